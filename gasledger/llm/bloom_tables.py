"""Batched invertible Bloom lookup tables (IBLTs) of 64-bit digests.

Each table has ``NUM_HASHES`` equal subtables, and a digest is inserted into one cell of each. A
cell stores the count of its digests, their XOR, and the XOR of their checksums. Subtracting two
tables cancels their shared digests, however many there are. A cell left with one digest (a pure
cell) yields that digest. Removing it from its other cells exposes more pure cells, and this peeling
continues until the table is empty or no pure cell remains.

See Eppstein, Goodrich, Uyeda and Varghese, "What's the Difference?" (2011).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NUM_HASHES = 4
CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checksums", "<u4")])

# The increment and the multipliers of the SplitMix64 generator.
_HASH_INCREMENT = 0x9E3779B97F4A7C15
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Entries(NamedTuple):
    """Digests, each with its table index and a sign: 1 to insert it, -1 to remove it."""

    owners: np.ndarray
    digests: np.ndarray
    signs: np.ndarray

    def where(self, selector: np.ndarray) -> Entries:
        return Entries(*(values[selector] for values in self))

    def of_tables(self, table_indices: np.ndarray) -> Entries:
        """Select the entries for ``table_indices`` (ascending) and reindex those tables from 0."""
        selected = self.where(np.isin(self.owners, table_indices))
        return selected._replace(owners=np.searchsorted(table_indices, selected.owners))

    @staticmethod
    def joined(batches: list[Entries]) -> Entries:
        return Entries(*map(np.concatenate, zip(*batches)))


def _hash_digests(digests: np.ndarray, hash_index: int) -> np.ndarray:
    mixed = digests + np.uint64(_HASH_INCREMENT * (hash_index + 1) % 2**64)
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        mixed = (mixed ^ (mixed >> shift)) * np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return _hash_digests(digests, NUM_HASHES).astype(np.uint32)


def _apply_entries(tables: np.ndarray, entries: Entries) -> None:
    subtable_size = tables.shape[1] // NUM_HASHES
    checksums = _compute_checksums(entries.digests)
    for hash_index in range(NUM_HASHES):
        indices = entries.owners, hash_index * subtable_size + (
            _hash_digests(entries.digests, hash_index) % subtable_size
        ).astype(np.intp)
        np.add.at(tables["count"], indices, entries.signs)
        np.bitwise_xor.at(tables["digests"], indices, entries.digests)
        np.bitwise_xor.at(tables["checksums"], indices, checksums)


def build_tables(entries: Entries, num_tables: int, num_cells: int) -> np.ndarray:
    """Build a ``CELL_DTYPE`` array from the entries, with one row per table."""
    tables = np.zeros((num_tables, num_cells), CELL_DTYPE)
    _apply_entries(tables, entries)
    return tables


def subtract(tables: np.ndarray, other_tables: np.ndarray) -> np.ndarray:
    difference = tables.copy()
    difference["count"] -= other_tables["count"]
    difference["digests"] ^= other_tables["digests"]
    difference["checksums"] ^= other_tables["checksums"]
    return difference


def sizes(tables: np.ndarray) -> np.ndarray:
    """Return the number of digests in each table."""
    return tables["count"].sum(axis=1) // NUM_HASHES


def peel(tables: np.ndarray) -> tuple[Entries, np.ndarray]:
    """Peel the tables in place. Return the fully decoded tables' entries and a success mask."""
    peeled = []
    # Each round permanently empties a cell, unless a checksum match is a false positive.
    for _ in range(tables.shape[1]):
        table_indices, cell_indices = np.nonzero(np.abs(tables["count"]) == 1)
        cells = tables[table_indices, cell_indices]
        pure_entries = Entries(table_indices, cells["digests"], cells["count"])
        pure_entries = pure_entries.where(
            _compute_checksums(pure_entries.digests) == cells["checksums"]
        )
        pure_entries = pure_entries.where(
            np.lexsort((pure_entries.digests, pure_entries.owners))
        )
        is_first = np.ones(len(pure_entries.owners), bool)
        is_first[1:] = (np.diff(pure_entries.owners) != 0) | (
            np.diff(pure_entries.digests) != 0
        )
        peeled.append(pure_entries.where(is_first))
        if not len(pure_entries.owners):
            break
        _apply_entries(tables, peeled[-1]._replace(signs=-peeled[-1].signs))
    is_decoded = ~tables.view(np.uint8).any(axis=1)
    entries = Entries.joined(peeled)
    return entries.where(is_decoded[entries.owners]), is_decoded
