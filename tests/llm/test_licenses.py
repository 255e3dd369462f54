"""Tests for license phrase matching (against brute force) and fuzzy matching of edited notices."""

from __future__ import annotations

import random
import re

import pytest

from spanwood.llm import queries
from spanwood.llm.license_templates import BASE_PHRASES, NOTICES, Template
from spanwood.llm.licenses import (
    BLOCK_WORDS,
    DOTTED_I,
    KELVIN,
    _split_words,
    scan_licenses,
)
from spanwood.llm.words import ALPHANUMERIC
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    generate_text,
    tokenize_words,
    write_tables,
)
from tests.support import assert_rows_equal, get_executed_plan

MIT = NOTICES[0].text
MIT_WORDS = tokenize_words(MIT, ALPHANUMERIC)


def assert_base_columns(spark, tables_dir):
    expected = []
    for doc_id, text in read_column_by_id(tables_dir, "documents", "text").items():
        words = tokenize_words(text, ALPHANUMERIC)
        label_by_pos = {
            pos: phrase.label
            for phrase in BASE_PHRASES
            for pos in range(len(words))
            if " ".join(words[pos : pos + phrase.text.count(" ") + 1]) == phrase.text
        }
        pos_bounds = min(label_by_pos, default=None), max(label_by_pos, default=None)
        labels = ",".join(sorted(set(label_by_pos.values())))
        expected.append((doc_id, len(words), len(label_by_pos), *pos_bounds, labels))
    rows = queries.license_mentions(spark, tables_dir).collect()
    assert_rows_equal((row[:6] for row in rows), expected)
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_base_phrases_in_sample_documents(spark, larger_tables):
    assert_base_columns(spark, larger_tables)


def test_base_phrases_in_edge_case_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT License",
        "mit license MIT-LICENSE mit_license, mit",
        "general general public license public license general public",
        "MİT license, mit licenseé, summit license, mit\xa0license, Ünder APACHE\nLicense",
        *(
            "x " * (BLOCK_WORDS - offset) + "general public license"
            for offset in range(4)
        ),
        "mit license " * 5_000 + "y " * 200_000 + "apache license",
    ]
    assert_base_columns(spark, write_tables(tmp_path, documents=list(enumerate(texts))))


def test_matches_edited_notices_but_not_fragments(spark):
    rng, n = random.Random(0), len(MIT_WORDS)
    edited_words = (
        MIT_WORDS[:20] + ["very", "freely"] + MIT_WORDS[20:40] + MIT_WORDS[43:]
    )
    texts = [
        f"{generate_text(rng, 250)} {MIT} {generate_text(rng, 9)}",
        " ".join(edited_words),
        f"{MIT} {MIT}",
        "permission is hereby granted " * 50 + MIT,
        " ".join(MIT_WORDS[:30]),
        " ".join(rng.sample(MIT_WORDS, n)),
        " ".join(MIT_WORDS[:15] + generate_text(rng, n - 30).split() + MIT_WORDS[-15:]),
        *(notice.text for notice in NOTICES),
    ]
    spans_by_doc = dict(
        scan_licenses(make_documents_df(spark, enumerate(texts)))
        .drop("n_words")
        .collect()
    )
    assert [[span[:2] for span in spans_by_doc[doc_id]] for doc_id in range(7)] == [
        [(250, 250 + n)],
        [(0, n - 1)],
        [(0, n), (n, 2 * n)],
        [(200, 200 + n)],
        [],
        [],
        [],
    ]
    assert (
        spans_by_doc[0][0].similarity == 1 and 0.85 < spans_by_doc[1][0].similarity < 1
    )
    for doc_id, notice in enumerate(NOTICES, start=7):
        assert (notice.name, notice.label, 1.0) in [
            span[2:] for span in spans_by_doc[doc_id]
        ]


def test_custom_templates_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "Copyleft!"),
        (1, "a copyleft"),
        (1, "a copyleft"),
        (1, "b"),
        (2, None),
    ]
    actual = scan_licenses(
        make_documents_df(spark, rows), [Template("c", "c", "COPYLEFT")]
    )
    starts = actual.selectExpr("doc_id", "n_words", "spans.start")
    assert_rows_equal(starts, [(None, 1, [0]), (1, 2, [1]), (1, 1, []), (2, 0, [])])
    with pytest.raises(ValueError, match="need words"):
        scan_licenses(make_documents_df(spark, rows), [Template("c", "c", "...")])


def test_scan_avoids_python_udfs_and_tokenizes_once(spark, sample_tables):
    plan = get_executed_plan(queries.license_mentions(spark, sample_tables))
    assert not re.search("Python|Arrow|Pandas|RDD", plan)
    assert plan.count("regexp_extract_all") == plan.count("FileScan") == 1


def test_word_regex_lists_separators_without_ranges(spark, sample_tables):
    plan = get_executed_plan(queries.license_mentions(spark, sample_tables))
    (separators,) = re.findall(r"\[\^(\S+)\]\+", plan)
    assert "-" not in separators


def test_splits_words_only_on_non_alphanumeric_ascii(spark, tmp_path):
    code_points = [*range(0x180), 0x2028, 0xFFFD, 0x1F333, 0x10FFFF]
    rows = [(code, "{0}mit{0}license{0}".format(chr(code))) for code in code_points]
    assert_base_columns(spark, write_tables(tmp_path, documents=rows))


def test_deduplicates_by_id_and_text_including_null_and_empty_values(spark):
    rows = [
        (None, None),
        (None, "a MIT license"),
        (1, ""),
        (1, None),
        (2, "..."),
        (3, MIT),
    ]
    actual = scan_licenses(make_documents_df(spark, rows * 2)).selectExpr(
        "doc_id", "n_words", "spans.start"
    )
    zero_word_rows = [(doc_id, 0, []) for doc_id in (None, 1, 1, 2)]
    assert_rows_equal(
        actual, [*zero_word_rows, (None, 3, [1]), (3, len(MIT_WORDS), [0])]
    )


def test_uses_ascii_only_lowercasing_only_when_it_could_affect_matches(spark):
    docs = make_documents_df(
        spark, enumerate(["ÉA", f"ÉA{DOTTED_I}", f"ÉA{KELVIN}", None])
    )
    assert_rows_equal(
        docs.select(
            *(
                _split_words("text", ascii_templates)
                for ascii_templates in (True, False)
            )
        ),
        [(["éa"], ["Éa"]), ([f"Éa{DOTTED_I}"],) * 2, ([f"Éa{KELVIN}"],) * 2, ([], [])],
    )


def test_non_ascii_lowercases_to_one_non_ascii_char_except_dotted_i_and_kelvin(spark):
    characters = [
        chr(code) for code in (*range(0x80, 0xD800), *range(0xE000, 0x110000))
    ]
    docs = make_documents_df(spark, [(0, " ".join(characters))])
    (lowered,) = docs.selectExpr("lower(text COLLATE UNICODE)").first()
    pairs = zip(characters, lowered.split(" "), strict=True)
    assert [old for old, new in pairs if new.isascii() or len(new) != 1] == [
        DOTTED_I,
        KELVIN,
    ]


@pytest.mark.parametrize(
    "wording, matching", [("kit", [0, 1]), ("Été", [4]), ("été", [5])]
)
def test_matching_is_case_sensitive_only_for_non_ascii(spark, wording, matching):
    texts = ["KIT", "É KIT", f"{KELVIN}IT", f"K{DOTTED_I}T", "ÉTé", "éTé", "ÉTÉ", None]
    actual = scan_licenses(
        make_documents_df(spark, enumerate(texts)), [Template("t", "t", wording)]
    )
    assert sorted(row.doc_id for row in actual.collect() if row.spans) == matching


def test_block_splitting_avoids_interpreted_lambdas(spark, sample_tables):
    plan = get_executed_plan(queries.license_mentions(spark, sample_tables))
    assert not re.search("Generate .*lambdafunction", plan)


def test_edited_notice_score_is_independent_of_block_boundaries(spark):
    notice = " ".join(MIT_WORDS[:20] + ["Überall"] * 8 + MIT_WORDS[24:])
    starts = range(2 * BLOCK_WORDS - len(MIT_WORDS) - 5, 2 * BLOCK_WORDS + 2)
    actual = scan_licenses(
        make_documents_df(spark, [(start, "x " * start + notice) for start in starts])
    )
    spans = actual.selectExpr("doc_id", "inline(spans)").collect()
    assert sorted((span.doc_id, span.start) for span in spans) == list(
        zip(starts, starts)
    )
    assert len({(span.end - span.start, span.similarity) for span in spans}) == 1


def test_prunes_positions_before_generating_ngrams(spark, sample_tables):
    plan = get_executed_plan(queries.license_mentions(spark, sample_tables))
    assert re.search(
        r"(?s)explode\(array\(xxhash64.*BroadcastHashJoin [^\n]*ExistenceJoin", plan
    )


def test_matches_templates_of_different_lengths_with_shared_prefix(spark):
    templates = [
        Template(text, "t", text) for text in ("a", "a b", "a b c d", "c d e f")
    ]
    texts = ["a b c d e f", "x a b c x a", "c d e", "", None]
    actual = scan_licenses(make_documents_df(spark, enumerate(texts)), templates)
    expected = [["a", "a b", "a b c d", "c d e f"], ["a", "a b", "a"], [], [], []]
    assert_rows_equal(actual.select("doc_id", "spans.name"), enumerate(expected))
