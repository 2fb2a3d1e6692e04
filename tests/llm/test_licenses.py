"""Test that license detection generalizes to wordings not seen in training and ignores unrelated text."""

import re
import textwrap

import numpy as np
import pytest

from barlytics.llm import licenses, queries
from barlytics.llm.license_notices import NOTICES
from tests.llm.corpora import documents, make_edge_case_rows, read
from tests.support import get_physical_plan, to_pandas

# Synthetic notices with fictional copyright holders.
PARAPHRASED_NOTICES = {
    "// LICENSED UNDER THE APACHE LICENSE VERSION 2.0; see the file beside this one": "apache",
    "Copyright 1999 Nobody in Particular. All rights reserved.": "proprietary",
    "Our little toolkit is released under the MIT license, enjoy!": "mit",
    "These photos are licensed under CC BY-SA 3.0": "cc-by-sa",
    "The slides are licensed under CC BY 4.0 unless noted": "cc-by",
    "Licensed*** under### CC%%% BY-NC$$$ 4.0.&&&": "cc-by-nc",
    "The game is licensed under the GNU General Public License, version 2": "gpl",
    "The codec is licensed under the GNU Lesser General Public License, version 2.1": "lgpl",
    "The server is licensed under the GNU Affero General Public License": "agpl",
    "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "It is not licensed under CC BY-NC 4.0 but released under the MIT License.": "mit",
}
UNRELATED_TEXTS = [
    "The Apache and their neighbours traded along the river.",
    "MIT",
    "Er ist mit dem Zug gekommen.",
    "A license to fish can be bought by the general public.",
    "We reserved a table for all of us.",
    "Licensed under the Imaginary Teapot Covenant.",
]
NEGATED_NOTICES = [
    "This code is not released under the MIT License.",
    "These files aren't licensed under the Apache License, Version 2.0.",
    "The work is no longer\nlicensed under the GNU General Public License, version 3.",
]


def make_gnu_header(name):
    return [
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.",
        f"You should have received a copy of the {name} along with this program. If not, see the web site.",
    ]


# Standard source file license headers, split into paragraphs.
HEADERS = {
    "gpl": make_gnu_header("GNU General Public License"),
    "agpl": make_gnu_header("GNU Affero General Public License"),
    "lgpl": make_gnu_header("GNU Lesser General Public License"),
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
        "The above copyright notice and this permission notice shall be included in all copies of the Software.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "1. Redistributions of source code must retain the above copyright notice and this list of conditions.",
        "2. The names of the contributors may not be used to endorse products without prior written permission.",
    ],
}


@pytest.fixture(scope="module")
def model(odd_docs):
    return licenses.fit_licenses(odd_docs)


def run_license_scan(spark, model, texts, **options):
    return to_pandas(
        licenses.scan_licenses(documents(spark, texts), model, **options), "doc_id"
    )


def test_classifies_known_and_paraphrased_notices_and_ignores_other_texts(spark, model):
    expected = {
        text: family for family, notices in NOTICES.items() for text in notices
    } | PARAPHRASED_NOTICES
    expected |= dict.fromkeys(UNRELATED_TEXTS + NEGATED_NOTICES, "unknown")
    result = run_license_scan(
        spark, model, [f"Some heading\n\n{text}\nSome ending" for text in expected]
    )
    assert dict(zip(expected, result.license, strict=True)) == expected
    detected = result[result.license != "unknown"]
    assert set(detected.paragraph) == {2} and detected.probability.between(0.5, 1).all()


def test_license_grant_overrides_all_rights_reserved_in_wrapped_and_commented_headers(
    spark, model
):
    texts, expected = [], []
    for family, paragraphs in HEADERS.items():
        for width, prefix, newline in (
            (70, "", "\n"),
            (30, "# ", "\n"),
            (76, " * ", "\r\n"),
            (50, "// ", "\n"),
        ):
            wrapped = [
                line
                for paragraph in paragraphs
                for line in ("", *textwrap.wrap(paragraph, width))
            ]
            lines = [
                "Copyright (c) 1999 Nobody in Particular",
                "All rights reserved.",
                *wrapped,
            ]
            texts.append(
                newline.join(prefix + line for line in lines)
                + f"{newline}{newline}int main() {{}}"
            )
            expected.append((family, f"{family},proprietary"))
    result = run_license_scan(spark, model, texts)
    assert list(zip(result.license, result.families, strict=True)) == expected


def test_probabilities_and_template_coverage_match_reference(spark, model):
    def extract_ngrams(text, *sizes):
        words = re.findall(r"[^\W_]+", text.lower())
        return {
            " ".join(words[n : n + size])
            for size in sizes
            for n in range(len(words) - size + 1)
        }

    texts = [
        *list(PARAPHRASED_NOTICES)[:-1],
        *(header[0] for header in HEADERS.values()),
    ]
    weights = dict(model.weights.collect())
    predictions = (
        licenses.classify_paragraphs(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, predictions, strict=True):
        logits = np.sum(
            [
                model.intercepts,
                *(
                    weights[ngram]
                    for ngram in extract_ngrams(text, 1, 2, 3) & weights.keys()
                ),
            ],
            axis=0,
        )
        logits[0] += model.unknown_shift
        exp_logits = np.exp((logits - logits.max()) / model.temperature)
        family = model.classes[exp_logits.argmax()]
        coverage = max(
            len(extract_ngrams(text, 2) & extract_ngrams(notice, 2))
            / len(extract_ngrams(notice, 2))
            for notice in NOTICES[family]
        )
        assert row[2:] == (
            family,
            pytest.approx(exp_logits.max() / exp_logits.sum()),
            pytest.approx(coverage),
        )


def test_prediction_requires_template_match(spark, model):
    texts = ["A talk about the GNU Affero General Public"]
    assert (
        run_license_scan(
            spark, model, texts, min_probability=0, min_template_share=0
        ).license[0]
        == "agpl"
    )
    assert (
        run_license_scan(spark, model, texts, min_probability=0).license[0] == "unknown"
    )


def test_finds_all_notices_in_long_wrapped_text(spark, model):
    text = (
        "filler\n\n" * 30_000
        + NOTICES["bsd"][0].replace(", ", ",\n")
        + "\n\nAll rights\nreserved"
    )
    result = run_license_scan(spark, model, [text], separator=r"\n\s*\n").iloc[0]
    assert list(result[["license", "paragraph", "n_notices", "families"]]) == [
        "bsd",
        30_000,
        2,
        "bsd,proprietary",
    ]


def test_edge_case_rows_have_unknown_license(odd_docs, model):
    result = licenses.scan_licenses(odd_docs, model).collect()
    assert {row[1:] for row in result} == {("unknown", None, None, None, 0, "")}
    assert sorted(str(row.doc_id) for row in result) == sorted(
        {str(row[0]) for row in make_edge_case_rows()}
    )


def test_fit_and_scan_handle_empty_input(no_docs):
    assert (
        licenses.scan_licenses(no_docs, licenses.fit_licenses(no_docs)).collect() == []
    )


def test_corpus_scan_detects_licenses_without_python_udfs(spark, medium_dir):
    licenses_df = queries.document_licenses(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|UDF", get_physical_plan(licenses_df)
    )
    result = to_pandas(licenses_df).merge(read(medium_dir, "documents"), how="outer")
    keywords = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU",
        "mit": "MIT License",
    }
    keywords["proprietary"] = "rights reserved"
    expected = [
        ",".join(family for family, keyword in keywords.items() if keyword in text)
        for text in result.text
    ]
    assert list(result.families) == expected
