"""Default reference data for licence scans: standard licence texts, headers and one-line notices."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, explode, from_json, inline, lit

# Licence categories, ordered from least to most restrictive.
TERMS = ("public-domain", "permissive", "copyleft", "non-commercial", "proprietary")

# Standard full texts for short licences and standard headers for long ones.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

MIT = f"""{_MIT_GRANT}

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:"""

_BSD_CLAUSES = (
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.""",
)

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)

# SPDX identifier, terms and common aliases.
_SINGLE_LICENSES = (
    ("0BSD", "public-domain", ("Zero-Clause BSD", "BSD Zero Clause")),
    (
        "Apache-2.0",
        "permissive",
        ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2"),
    ),
    ("BSD-2-Clause", "permissive", ("2-Clause BSD", "Simplified BSD")),
    ("BSD-3-Clause", "permissive", ("3-Clause BSD", "New BSD")),
    ("CC0-1.0", "public-domain", ("CC0", "CC0 1.0 Universal")),
    ("ISC", "permissive", ()),
    ("MIT", "permissive", ("Expat",)),
    (
        "MPL-2.0",
        "copyleft",
        ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    ),
    ("Unlicense", "public-domain", ()),
)

_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)

_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-NC", "non-commercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "non-commercial", "Attribution-NonCommercial-ShareAlike"),
    ("BY-ND", "proprietary", "Attribution-NoDerivatives"),
    ("BY-NC-ND", "proprietary", "Attribution-NonCommercial-NoDerivatives"),
)

_NOTICE_PREFIXES = (
    "License:",
    "SPDX-License-Identifier:",
    *(
        f"{subject} {verb} under {article}"
        for subject in (
            "",
            "This work is",
            "This file is",
            "This project is",
            "This software is",
            "Text is",
        )
        for verb in ("licensed", "released", "distributed", "available")
        for article in ("", "a", "the", "the terms of the")
    ),
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return a `license`, `terms` and `text` row per text variant. Notices combine every prefix with every name."""
    single_row = spark.range(1, numPartitions=1)
    notices = (
        single_row.select(_rows(_iter_license_names()))
        .withColumn("lead_in", explode(lit(list(_NOTICE_PREFIXES))))
        .withColumn("ending", explode(lit(["", "License"])))
        .select(
            "license",
            "terms",
            concat_ws(" ", "lead_in", "text", "ending").alias("text"),
        )
    )
    return single_row.select(_rows(_iter_license_texts())).unionByName(notices)


def _rows(entries: Iterator[tuple[str, str, str]]) -> Column:
    records = [dict(zip(("license", "terms", "text"), entry)) for entry in entries]
    return inline(
        from_json(
            lit(json.dumps(records)),
            "array<struct<license:string, terms:string, text:string>>",
        )
    )


def _iter_license_names() -> Iterator[tuple[str, str, str]]:
    for identifier, terms, aliases in _SINGLE_LICENSES:
        yield from ((identifier, terms, name) for name in (identifier, *aliases))
    for short_name, full_name, versions in _GNU_LICENSES:
        for version in versions:
            identifier, short_version = f"{short_name}-{version}", version.removesuffix(
                ".0"
            )
            aliases = (
                f"{full_name}, version {short_version}",
                f"{full_name} v{version}",
                f"{short_name}v{short_version}",
                f"GNU {short_name}v{short_version}",
            )
            for name in (
                identifier,
                f"{identifier}-only",
                f"{identifier}-or-later",
                *aliases,
            ):
                yield identifier, "copyleft", name
    for short_name, terms, full_name in _CREATIVE_COMMONS:
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            identifier, title = (
                f"CC-{short_name}-{version}",
                f"Creative Commons {full_name} {version}",
            )
            yield from (
                (identifier, terms, name)
                for name in (identifier, title, f"{title} {jurisdiction}")
            )


def _iter_license_texts() -> Iterator[tuple[str, str, str]]:
    full_texts = [
        ("MIT", "permissive", MIT),
        ("ISC", "permissive", f"{_ISC_GRANT}, {_ISC_CONDITION} {_ISC_DISCLAIMER}"),
        ("0BSD", "public-domain", f"{_ISC_GRANT}. {_ISC_DISCLAIMER}"),
    ]
    for num_clauses in (2, 3):
        for bullet in ("*", "{}."):
            clauses = " ".join(
                f"{bullet.format(number)} {text}"
                for number, text in enumerate(_BSD_CLAUSES[:num_clauses], 1)
            )
            full_texts.append(
                (
                    f"BSD-{num_clauses}-Clause",
                    "permissive",
                    f"{_BSD_GRANT} {clauses} {_BSD_DISCLAIMER}",
                )
            )
    for identifier, terms, text in full_texts:
        name = f"{identifier} License"
        for title in ("", name, f"The {name}", f"The {name} ({identifier})"):
            yield identifier, terms, f"{title} {text}"
            yield identifier, terms, f"{title} All rights reserved. {text}"
    for short_name, full_name, versions in _GNU_LICENSES:
        for version in versions:
            for work_type in ("program", "library"):
                header = _GNU_HEADER.format(
                    work=work_type, name=full_name, version=version.removesuffix(".0")
                )
                yield f"{short_name}-{version}", "copyleft", header
    yield "MIT", "permissive", _MIT_GRANT
    yield "Apache-2.0", "permissive", _APACHE_HEADER
    yield "MPL-2.0", "copyleft", _MOZILLA_HEADER
    yield "Unlicense", "public-domain", _UNLICENSE_HEADER
    yield "LicenseRef-all-rights-reserved", "proprietary", "All rights reserved."
