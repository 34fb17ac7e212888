"""Pipeline that turns raw documents into packed training sequences.

``run`` applies the stages and returns the placement of every document chunk.
``build_training_set`` also writes the token sequences themselves, in mix order.

Every stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve their input columns, including any extra ones. No stage truncates long texts, and
empty input produces empty output throughout.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from gasledger.folders import Folder
from gasledger.llm import language, recipe, simhash
from gasledger.llm.frames import read_table
from gasledger.workspace import unique_folder, releasing_tables

logger = logging.getLogger("gasledger.corpus")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageCount(NamedTuple):
    stage: str
    rows_in: int
    rows_out: int


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that protects the input from column name clashes."""
    return docs.select(*columns, struct("*").alias("row"))


def keep_identified(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    dictionaries: Mapping[str, bytes] | None = None,
) -> DataFrame:
    """Drop documents with no identifiable language: ties, null texts and texts without letters.

    Unless provided, the dictionaries are learned from the documents' labels, so a fully unlabelled
    input yields no rows. Classification depends only on the text, so duplicate rows get the same
    result.
    """
    if dictionaries is None:
        classified = recipe.with_languages(
            _select_with_row_struct(docs, "doc_id", "text", "lang")
        )
    else:
        classified = language.identify_languages(
            _select_with_row_struct(docs, "text"), dictionaries
        )
    return classified.where("NOT rejected").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates.

    Null and blank texts count as duplicates of each other, as do repeated rows.
    """
    return simhash.drop_near_duplicates(docs, recipe.NEAR_DUPLICATES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source mix, emitting zero, one or two rows per document.

    A null source is treated as a separate source, texts without words are dropped, and duplicate
    rows count as one document. Ties in the mix order go to the earlier source.
    """
    return recipe.plan_mix(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into sequences, placing a document's two copies in different ones.

    Null text is treated as empty, and chunks of equal length are ordered by id.
    """
    return recipe.pack_documents(docs, search=recipe.MIX_PACKING_SEARCH)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def _run_stages(
    stages: Iterable[tuple[str, Stage]], sf_dir: str, folder: Folder
) -> Iterator[StageCount]:
    """Run each stage, writing ``<name>.parquet`` to the folder for the next stage to read."""
    spark = folder.spark
    docs = read_table(spark, sf_dir, "documents")
    rows_in = spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    for name, stage in stages:
        path = (folder / f"{name}.parquet").path
        with releasing_tables():
            stage(spark, docs, sf_dir).write.parquet(path)
        stage_count = StageCount(name, rows_in, spark.read.parquet(path).count())
        level = logging.WARNING if stage_count.rows_out < rows_in / 2 else logging.INFO
        logger.log(level, "%s: %s rows in, %s out", *stage_count)
        yield stage_count
        docs = read_table(spark, folder.path, name)
        rows_in = stage_count.rows_out


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, with intermediate Parquet tables in the shared folder."""
    folder = unique_folder(spark, "corpus")
    *_, last = _run_stages(STAGES, sf_dir, folder)
    return read_table(spark, folder.path, last.stage)


def build_training_set(
    spark: SparkSession,
    sf_dir: str,
    output: str,
    dictionaries: Mapping[str, bytes] | None = None,
    max_rejected_share: float = 0.1,
) -> list[StageCount]:
    """Write a training set to the new folder ``output`` and return each stage's row counts.

    In addition to one table per stage, writes ``sequences`` (token ids in mix order), ``rejected``
    (ids of documents with no identifiable language) and ``stage_counts``.

    Missing or inconsistently spelled language labels cause valid documents to be rejected, so this
    raises ``ValueError`` if the share of rejected documents exceeds ``max_rejected_share``.
    """
    folder = Folder(spark, output)

    def load(name: str, base_dir: str = output) -> DataFrame:
        return read_table(spark, base_dir, name)

    def save(df: DataFrame, name: str) -> None:
        df.write.parquet((folder / f"{name}.parquet").path)

    stages = dict(
        STAGES, language_id=partial(keep_identified, dictionaries=dictionaries)
    )
    stage_runs = _run_stages(stages.items(), sf_dir, folder)
    _, input_count, identified_count = language_counts = next(stage_runs)
    all_ids = load("documents", sf_dir).select("doc_id")
    identified_ids = load("language_id").select("doc_id")
    save(all_ids.exceptAll(identified_ids), "rejected")
    if input_count - identified_count > max_rejected_share * input_count:
        raise ValueError(
            f"only {identified_count} of {input_count} documents have a clear language;"
            " mend the labels or pass dictionaries"
        )
    counts = [language_counts, *stage_runs]
    with releasing_tables():
        save(
            recipe.build_training_sequences(load("near_dedup"), load("packing")),
            "sequences",
        )
    save(spark.createDataFrame(counts).coalesce(1), "stage_counts")
    return counts
