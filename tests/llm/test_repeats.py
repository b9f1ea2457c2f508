import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_prose,
    add_conflicting_columns,
    generate_words,
)
from tests.support import LARGE_DATA_CONF
from tillhouse.llm.column_bwt import END_MARKER, sort_suffixes
from tillhouse.llm.repeats import remove_repeats
from tillhouse.session import settings


def assert_matches_brute_force(result_df, length):
    results = result_df.collect()
    contents = [(row.text or "").encode() for row in results]
    counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    for row, content in zip(results, contents):
        is_removed = np.zeros(len(content), bool)
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                is_removed[i : i + length] = True
        runs = [
            list(run)
            for removed, run in groupby(range(len(content)), is_removed.__getitem__)
            if removed
        ]
        assert row.spans == [(run[0], run[-1] + 1) for run in runs]
        assert row.kept == np.frombuffer(content, np.uint8)[~is_removed].tobytes()
    return results


@pytest.mark.parametrize("block_rows", [1, 7, 1 << 17])
def test_columnwise_suffix_sort_matches_naive_sort(tmp_path, block_rows):
    rng = random.Random(block_rows)
    strings = [
        bytes(rng.choices(b"aab\0\xfe", k=rng.randint(0, 14))) for _ in range(40)
    ]
    strings += [b"aaaaaa", b"aaaaaa", b""]
    text = b"".join(string + bytes([END_MARKER]) for string in strings)
    expected = sorted(
        (text[offset : text.index(END_MARKER, offset)], offset)
        for offset in range(len(text))
    )
    (scratch_dir := tmp_path / "with a space").mkdir()
    bwt, lcp, suffix_array = map(
        np.concatenate,
        zip(*sort_suffixes(pa.array(strings), f"file:{scratch_dir}", block_rows)),
    )
    assert list(suffix_array) == [offset for _, offset in expected]
    assert list(bwt) == [text[offset - 1] for _, offset in expected]
    assert list(lcp) == [0] + [
        len(commonprefix([left, right]))
        for (left, _), (right, _) in zip(expected, expected[1:])
    ]
    assert not list(scratch_dir.iterdir())


@pytest.mark.parametrize(
    ("length", "bounds", "route"),
    [
        (1, {}, {}),
        (12, {"collection_fragments": 500}, {}),
        (15, {"anchor_fragments": 3}, LARGE_DATA_CONF),
    ],
    ids=["single bytes", "several collections", "crowded anchors"],
)
def test_short_windows_match_brute_force_on_small_alphabet(
    spark, length, bounds, route
):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("aabé", k=rng.randint(0, 120))) for _ in range(150)
    ] + ["xyz"]
    texts += ["cd" * 40 + "e" + "cd" * 7, "d" + "cd" * 6 + "f", "g" * 30 + "h" * 30]
    with settings(spark, route):
        assert_matches_brute_force(
            remove_repeats(documents(spark, enumerate(texts)), length, **bounds), length
        )


def test_handles_min_length_boundary_and_near_duplicates(spark):
    rng = random.Random(8)
    base = generate_words(rng, 600)
    shared_passage = generate_prose(rng, 10)
    texts = [" ".join(replace_random_words(rng, base, 6)) for _ in range(8)]
    texts += [
        generate_prose(rng, 3) + shared_passage + generate_prose(rng, 3)
        for _ in range(60)
    ]
    for size in (399, 400, 401):
        passage = "".join(rng.choices("abcdefgh", k=size))
        texts += [
            f"{generate_prose(rng, 9)}<{passage}>{generate_prose(rng, 9)}",
            f"{passage}]{generate_prose(rng, 2)}",
        ]
    results = assert_matches_brute_force(
        remove_repeats(documents(spark, enumerate(texts)), anchor_fragments=20), 400
    )
    assert [row.spans for row in sorted(results)[-5::2]] == [[], [(0, 400)], [(0, 401)]]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(9)
    duplicate_text = generate_prose(rng, 20)
    repeated_passage = generate_prose(rng, 12)
    long_text = generate_prose(rng, 3000)
    data = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (4, duplicate_text),
        (4, duplicate_text),
        (None, f"<{duplicate_text[100:700]}>"),
    ]
    data += [
        (5, "a" * 400),
        (6, "b" * 401),
        (7, "xy" * 20_000),
        (8, f"{repeated_passage}|{long_text}|{repeated_passage}"),
    ]
    data += [(9, long_text[:300]), (10, long_text[300:600])]
    df = add_conflicting_columns(
        documents(spark, data), "spans", "kept", "digest", "content", "row", "start"
    )
    results = assert_matches_brute_force(remove_repeats(df), 400)
    assert len(results) == len(data)
    assert {(row.digest, row.content, row.row) for row in results} == {
        ("digest", "content", "row")
    }


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
