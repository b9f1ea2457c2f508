import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents, generate_prose, add_conflicting_columns
from tests.support import sort_rows, rows
from tillhouse.llm.tokens import count_tokens

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x85",
    "\x00",
]
TEXT_FRAGMENTS += [
    "\u0301",
    "İ",
    "ΟΔΟΣ",
    "中文",
    "😀",
    "\u1100\u1161",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "<|",
]
TEXT_FRAGMENTS += [
    "a",
    "The",
    "'s",
    "'LL",
    "12",
    "...",
    "e\u0301",
    "é",
    "×",
    "я",
    ",",
    "'",
    "=\u0338",
]


def generate_edge_case_documents() -> list[tuple]:
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    texts += [None, "", " \n ", generate_prose(rng, 5000), "x" * 20_000]
    return [*enumerate(texts), (1, "same id"), (1, "same id"), (None, "no id")]


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [
        ("word_bpe_49k.json", 4000),
        ("word_bpe_49k.json", 0),
        ("byte_bpe_50k.json", 1 << 24),
    ],
)
def test_token_counts_match_tokenizers_library(spark, name, broadcast_bytes):
    values = generate_edge_case_documents()
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / name))
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in values
    ]
    df = add_conflicting_columns(
        documents(spark, values), "row", "n_tokens", "pre_token", "found"
    )
    assert rows(
        count_tokens(df, str(TOKENIZER_DIR / name), broadcast_bytes)
    ) == sort_rows(expected)


@pytest.mark.parametrize(("values", "expected"), [([], []), ([(1, None)], [(1, 0, 0)])])
def test_handles_empty_input_and_null_text(spark, values, expected):
    assert (
        rows(
            count_tokens(
                documents(spark, values), str(TOKENIZER_DIR / "word_bpe_49k.json")
            )
        )
        == expected
    )


def test_rejects_tokenizer_without_pre_tokenizer(spark, tmp_path):
    (tmp_path / "whole.json").write_text(
        json.dumps({"pre_tokenizer": None, "added_tokens": []})
    )
    with pytest.raises(ValueError, match="pre-tokens"):
        count_tokens(documents(spark, []), str(tmp_path / "whole.json"))
