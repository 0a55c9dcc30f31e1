"""The licences recognised by default, keyed by SPDX identifier.

Short licences are stored in full; longer ones are matched by their digests and standard notices.
To recognise other texts, pass a table of them to ``scan_licences``.
"""

import re
from itertools import batched, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Licence texts and standard headers, without titles or copyright lines.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_TEMPLATE = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD_TEMPLATE = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either {version} of the License, or (at your
option) any later version.
"""

FULL_TEXTS = {
    "0BSD": _ISC_TEMPLATE.format(condition=""),
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": _BSD_TEMPLATE.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEMPLATE.format(third_clause=_BSD_THIRD_CLAUSE),
    "ISC": _ISC_TEMPLATE.format(condition=_ISC_CONDITION),
    "MIT": MIT,
    "MPL-2.0": MOZILLA_HEADER,
}

# The full name of each licence, which a notice may cite instead of its SPDX identifier.
LICENCE_NAMES = {
    "0BSD": "BSD Zero Clause License",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}

# The parts of a one-sentence notice, which ends in a licence's name or identifier.
_NOTICE_SUBJECTS = (
    "",
    "This file is",
    "This project is",
    "This software is",
    "This work is",
)
_NOTICE_VERBS = ("available", "distributed", "licensed", "released")
_NOTICE_CONNECTORS = ("under", "under a", "under the", "under the terms of the")
_WORK_TYPES = ("file", "library", "program")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Output of ``compute_catalogue_digests`` for the official long texts: length, opening, closing and
# digest. A second entry for a licence is the text without its "how to apply" appendix.
_LONG_LICENCE_DIGESTS = """
Apache-2.0         8281 apac icense 6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6
Apache-2.0         7436 apac itions b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9
Artistic-1.0-Perl  4851 thea theend 0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2
CC0-1.0            5605 crea hework a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336
GFDL-1.2          16270 gnuf ftware e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de
GFDL-1.3          18289 gnuf ftware af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723
GPL-1.0            9699 gnug istoit 7322acc694eca8d3f7afe8d8217075356a4a367594faa308e0173f8548438a49
GPL-1.0            7775 gnug itions 84ce413d19d34006463204be3fa00ed908ee82c70b815f9739e1e016462807d1
GPL-2.0           14143 gnug icense 6b0593b5fafa9ab7a6f7dbaabdb9ef339a4011dafc15d1a157cd626b5adac273
GPL-2.0           11980 gnug itions 7a0458ed51d60e724cfadc3200b020e3bd9c6637fba52c6a82c59865262eab38
GPL-3.0           27726 gnug plhtml 2fe58acda8859c9d9cf46f53ea713acce089c9fab234ea62bec59dbef9594004
GPL-3.0           25728 gnug itions 6cb36c69867724c4fbfe3314d04fae28caef34f601a4ec822ab1aab1637f447d
LGPL-2.0          19931 gnul istoit f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62
LGPL-2.0          18413 gnul itions 4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93
LGPL-2.1          20817 gnul istoit ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb
LGPL-2.1          19301 gnul itions 2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40
LGPL-3.0           5874 gnul ibrary 9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d
MPL-1.1           18680 mozi ations 94ff42a0ae3e7e9c907d3cfdddf16d991c10dc22cc8214498902fd03bdc34847
MPL-2.0           11916 mozi nsev20 38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61
"""


def load_known_licences(spark: SparkSession) -> DataFrame:
    """Return one row per ``licence`` and ``text`` variant, covering full texts and notices."""
    rows = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for licence, text in FULL_TEXTS.items():
        titles = (
            "",
            LICENCE_NAMES[licence],
            f"The {LICENCE_NAMES[licence]}",
            f"The {LICENCE_NAMES[licence]} ({licence})",
        )
        # Clauses are bulleted as often as they are numbered, so include both variants.
        bodies = dict.fromkeys([text, re.sub(r"(?m)^\d\.", "*", text)])
        rows += [(licence, "\n".join(parts)) for parts in product(titles, bodies)]
    for licence, name in LICENCE_NAMES.items():
        suffixes = ("", "-only", "-or-later") if name.startswith("GNU") else ("",)
        spdx_ids = [licence + suffix for suffix in suffixes]
        rows += [
            (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in spdx_ids
        ]
        for spdx_id, citation in [(licence, name), *zip(spdx_ids, spdx_ids)]:
            notices = product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_CONNECTORS, [citation]
            )
            rows += [(spdx_id, " ".join(parts)) for parts in notices]
        if name.startswith("GNU"):
            citation = dict(zip(("name", "version"), name.split(", ")))
            rows += [
                (licence, GNU_HEADER.format(work=work_type, **citation))
                for work_type in _WORK_TYPES
            ]
    return spark.createDataFrame(
        pa.table([*map(list, zip(*rows))], names=["licence", "text"])
    )


def load_long_licence_digests(spark: SparkSession) -> DataFrame:
    """Return each long ``licence`` with its ``length``, ``opening``, ``closing`` and ``digest``."""
    column_names = ["licence", "length", "opening", "closing", "digest"]
    columns = zip(*batched(_LONG_LICENCE_DIGESTS.split(), len(column_names)))
    digests_df = spark.createDataFrame(
        pa.table([*map(list, columns)], names=column_names)
    )
    return digests_df.withColumn("length", digests_df["length"].cast("int"))
