import re
import textwrap

from pyspark.sql.functions import col, expr

from quayside.llm import licenses
from quayside.llm.known_licenses import MIT
from quayside.llm.licenses import scan_licenses
from quayside.llm.queries import license_findings
from quayside.sources.inputs import read_input
from tests.comparison import assert_rows
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import get_executed_plan, make_df

NO_LICENSE = ([], None, False)


def test_matches_licenses_on_normalized_text(spark):
    # The copyright holders are fictional.
    rewrapped = textwrap.indent(textwrap.fill(MIT, 50), " * ").replace("\n", "\r\n")
    respelled = (
        MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace('"', "”")
        .upper()
    )
    cases = {
        f"MIT License\n\nCopyright (c) 2031 Pat Example\n\n{MIT}": (
            ["MIT"],
            "permissive",
            True,
        ),
        f"/* © 2029 Example Ltd.\r\n{rewrapped}\r\n */": (["MIT"], "permissive", True),
        respelled: (["MIT"], "permissive", True),
        MIT.replace("free of charge", "for a fee"): NO_LICENSE,
        f"{generate_text(1, 200_000)}\n\n{MIT}": (["MIT"], "permissive", False),
        "// SPDX-License-Identifier: GPL-2.0-only\nint x;": (
            ["GPL-2.0"],
            "copyleft",
            False,
        ),
        "License: MIT\nLicenced under CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0", "MIT"],
            "non-commercial",
            False,
        ),
        "It was not released under the MIT License.": NO_LICENSE,
        "Copyright 2030 Example": NO_LICENSE,
        "": NO_LICENSE,
        None: NO_LICENSE,
    }
    findings_df = scan_licenses(
        with_clashing_columns(make_numbered_documents(spark, cases))
    )
    assert_rows(
        findings_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_handles_large_custom_catalog_and_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(licenses, "BROADCAST_DIGESTS", 0)
    catalog_rows = [
        ("House", "proprietary", "For staff only."),
        ("Blank", "permissive", "..."),
        ("Null", None, None),
    ]
    docs = documents(
        spark,
        [
            (1, "FOR STAFF ONLY"),
            (1, "FOR STAFF ONLY"),
            (None, "x\nfor staff only"),
            (2, ""),
        ],
    )
    findings_df = scan_licenses(
        docs, make_df(spark, "license string, terms string, text string", catalog_rows)
    )
    assert_rows(
        findings_df,
        [
            (1, ["House"], "proprietary", True),
            (None, ["House"], "proprietary", False),
            (2, *NO_LICENSE),
        ],
    )


def test_detects_corpus_license_notices_without_python_udfs(spark, medium_tables):
    findings_df = license_findings(spark, medium_tables)
    has_notice = col("text").rlike(
        "(?m)^(This work is licensed|Licensed under|Released under|All rights).*\\.$"
    )
    joined_df = findings_df.join(
        read_input(spark, medium_tables, "documents"), "doc_id"
    )
    confusion_matrix_df = joined_df.groupBy(
        has_notice.alias("mentions"), expr("licenses != ''").alias("found")
    ).count()
    counts = {
        (row.mentions, row.found): row["count"] for row in confusion_matrix_df.collect()
    }
    assert (False, True) not in counts
    assert counts[True, True] >= 20 * counts.get((True, False), 1)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_executed_plan(findings_df)
    )
