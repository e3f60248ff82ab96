"""Column helpers agree with plain-Python statements of the same rules on random text."""

import random

from pyspark.sql import functions as F

from footfall.functions.strings import parse_int32, parse_int64, split_dropping_trailing, trim_controls


def java_split(text: str, sep: str) -> list[str]:
    """Split keeping leading and inner empty fields and dropping trailing ones."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(text: str) -> str:
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 32:
        start += 1
    while end > start and ord(text[end - 1]) <= 32:
        end -= 1
    return text[start:end]


def strict_int(text: str, bits: int):
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all(c in "0123456789" for c in body):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def random_texts(seed: int, n: int = 400) -> list[str]:
    rnd = random.Random(seed)
    alphabet = ["a", "b", ",", ",", " ", "\t", "\r", "\n", "\x00", "é", "字", "1", "9", "-", "+", "0"]
    texts = ["", ",", ",,", " ", "2147483647", "2147483648", "-2147483648", "9223372036854775808"]
    texts += ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 12))) for _ in range(n)]
    return texts


def test_split_trim_and_integers_match_reference(spark):
    texts = random_texts(11)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select(
        "i", split_dropping_trailing(F.col("t"), ",").alias("comma"), split_dropping_trailing(F.col("t"), " ").alias("space"),
        trim_controls(F.col("t")).alias("trimmed"), parse_int32(F.col("t")).alias("i32"),
        parse_int64(F.col("t")).alias("i64"),
    ).collect()
    for r in out:
        t = texts[r["i"]]
        assert list(r["comma"]) == java_split(t, ","), t
        assert list(r["space"]) == java_split(t, " "), t
        assert r["trimmed"] == java_trim(t), t
        assert r["i32"] == strict_int(t, 32), t
        assert r["i64"] == strict_int(t, 64), t
