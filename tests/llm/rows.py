"""Small made-up rows that the corpus operators must handle."""

from __future__ import annotations

ODD_TEXTS = [
    None, "", " ", "\n \t\n", "one", "one two", "ONE two\x0bthree", "a  b", "a \n b", "a  \nb", "é É ß ñ", "漢字かな", "\U0001f600 \U0001f600",
    "<|endoftext|> </s> <unk> ▁", "nul\x00byte", "İstanbul K'S 'll we've", "1234567890 3.14 1e9", "a\u00a0b\u2028c\u3000d", "$$$ ### |||",
    "the same line\nthe same line\nthe same line", "word " * 3000, "x" * 20000, "MIT License", "under the Apache License, Version 2.0.",
    "GNU General Public License version 3 or the MIT license, mit-license; general public  license",
]

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, label string, path string"


def documents(spark, texts=ODD_TEXTS, repeat: int = 1):
    """Documents with the given texts, null languages among them, columns with clashing names, and ``repeat`` copies."""
    rows = [
        (i, text, [None, "en", "fr"][i % 3], [None, "web"][i % 2], None, "x", "y", None) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows * repeat, DOCUMENTS)
