"""Licence texts and notices that are recognised by default, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_WARRANTY_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE {parties} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

{_WARRANTY_DISCLAIMER.format(parties="AUTHORS OR COPYRIGHT HOLDERS")}"""

_UNLICENSE = f"""This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.

{_WARRANTY_DISCLAIMER.format(parties="AUTHORS")}

For more information, please refer to <https://unlicense.org/>"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{endorsement}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_KEEP_NOTICE_CLAUSE = ", provided that the above copyright notice and this permission notice appear in all copies"

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Full texts of short licences and standard file headers of long ones.
LICENCE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(endorsement=""),
    "BSD-3-Clause": _BSD.format(endorsement=_NO_ENDORSEMENT),
    "GPL-2.0-or-later": _GPL_HEADER.format(version=2),
    "GPL-3.0-or-later": _GPL_HEADER.format(version=3),
    "ISC": _ISC.format(condition=_KEEP_NOTICE_CLAUSE),
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
    "Unlicense": _UNLICENSE,
}

# Start and end phrases, in canonical form, that delimit a licence's terms within a document.
BOUNDARY_PHRASES = (
    ("permission is hereby granted free of charge", "other dealings in the software"),
    ("permission to use copy modify and or distribute", "performance of this software"),
    ("redistribution and use in source and binary forms", "possibility of such damage"),
    ("licensed under the apache license", "limitations under the license"),
    ("this program is free software", "any later version"),
    ("this source code form is subject to", "mozilla org mpl 2 0"),
    (
        "shall mean the terms and conditions for use",
        "any such warranty or additional liability",
    ),
    (
        "conditions for copying distribution and modification",
        "possibility of such damages",
    ),
    ("refers to version 3 of the gnu", "copy of the program in return for a fee"),
    ("refers to version 3 of the gnu lesser", "choose that version for the library"),
    (
        "means each individual or legal entity that creates",
        "of this license must be attached",
    ),
    ("laws of most jurisdictions throughout the world", "this cc0 or use of the work"),
)

# Precomputed digests of each long licence's full canonical text and any delimited passages in it.
_LONG_DIGESTS = {
    "Apache-2.0": (
        "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2",
        "39d1b43d44abd12d299436dbedc54fba7c6af4b2582c2933f76b60c7d5fb7c39",
    ),
    "Artistic-1.0-Perl": (
        "47c5ee5525990956f2bcd593c4b3c0511589aa8daa4bff4865793b00c3d4c045",
    ),
    "CC0-1.0": (
        "b9fbc98c0e3dcf0096ded05a1a86a2d5b826fd1ff256f21133fe3ca5cf5c70fb",
        "609151c2cf11700538ef329251a00e2c245ccb140f371a78abaee3910af2952a",
    ),
    "GFDL-1.2-only": (
        "0e370f2fffd52b786574301843676ef7c3c7d4a80e06335641492f536015dab6",
    ),
    "GFDL-1.3-only": (
        "9ca8daea5d5909f266c996b0ee565772a6e8f4f6e2d5689a09b63e588545eea5",
    ),
    "GPL-1.0-only": (
        "ac910954c3184907f3947de0193b0169b8c69656ff2de7f3330438f6ba4fb746",
        "da9f21a8186d49cbc02a330c75f1a52d43e730b06c65c79251d2f474b4d0a192",
    ),
    "GPL-2.0-only": (
        "2e8e378a3d24393c0f3fd1439ffbe84e750886c09715e622426a6a0e54fa1bee",
        "87880c52d0cd489d7452de9e6d4e236c101e28061c394d3edc7403c67e986740",
    ),
    "GPL-3.0-only": (
        "3695e90f7fe4b461853cec533de5675ab2b6b1fcafcb504d6c64ded76f675d64",
        "9d57e878230b0510b036578c4ed1237b1e24252d70d1761343d887db3e02c982",
        "c88baf345e5f35b706b7d314110ee2e5828668d1f189c4acf24a2d4b9a93e631",
    ),
    "LGPL-2.0-only": (
        "4a1b1cb15d45262f049457ae26945909d0e5af93e2e3fb5de82c9f72ac6bebe2",
        "fbb99191126fa701811f02ef5845c7383187b57bb062f2f74c4ae4c0a7af2e3b",
    ),
    "LGPL-2.1-only": (
        "f2755dc4b609b314faab32d30ca6d0466b60adc931cece2ea4f0b61f483bfc98",
        "728b1edc10e43771950a3597f53f8b85bbc5842628d8bdad1db4c298134fe561",
    ),
    "LGPL-3.0-only": (
        "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
        "2ce93932398785e5db3eb860a592a03fa84d08e3334d898473aa3f8233150dd9",
    ),
    "MPL-1.1": ("661007e231ca5b302d4c3ee263967beb6a810bf9cb12a246d2d15ac0c31860b5",),
    "MPL-2.0": (
        "8dce888cb942d93cebeb8e0fea8afac43e084f54254ac4d9b99cfde68a62468b",
        "2d245f37170087c07abccf8ec258db74dcce3a1cd999a70f8770f3ef9ad6a83b",
    ),
}

# Licences whose first paragraph is unique in this module and so identifies them in a longer text.
_KNOWN_BY_OPENING = ("0BSD", "Apache-2.0", "ISC", "MIT", "Unlicense")

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Names used for each licence in titles and one-sentence notices.
_NAMES = {
    "0BSD": ("BSD Zero Clause License",),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-2.0-or-later": (
        "GNU General Public License, version 2 or later",
        "GPLv2 or later",
    ),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPLv3"),
    "GPL-3.0-or-later": (
        "GNU General Public License, version 3 or later",
        "GPLv3 or later",
    ),
    "ISC": ("ISC License",),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": ("Unlicense",),
    **{
        f"CC-{code}-4.0": (f"Creative Commons {terms} 4.0 International License",)
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    },
}
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "a", "the", "the terms of the")


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(licence_id, text)`` for each text, with and without a title, and each notice."""
    yield RIGHTS_RESERVED, "All rights reserved."
    for licence_id in _KNOWN_BY_OPENING:
        yield licence_id, LICENCE_TEXTS[licence_id].partition("\n\n")[0]
    for licence_id, text in LICENCE_TEXTS.items():
        yield licence_id, text
        for article, title in product(("", "The"), _NAMES[licence_id]):
            yield licence_id, f"{article} {title}\n\n{text}"
    for licence_id, names in _NAMES.items():
        yield licence_id, f"SPDX-License-Identifier: {licence_id}"
        for notice_parts in product(_SUBJECTS, _VERBS, _ARTICLES, (licence_id, *names)):
            yield licence_id, " ".join(notice_parts)


def iter_long_licence_digests() -> Iterator[tuple[str, str]]:
    """Yield ``(licence_id, digest)`` for the licences that are too long to embed in full."""
    return (
        (licence_id, digest)
        for licence_id, digests in _LONG_DIGESTS.items()
        for digest in digests
    )
