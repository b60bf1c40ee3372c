"""Small made-up documents: words drawn from a short list, with copies, odd rows and clashing columns."""

import random
import re

from pyspark.sql import functions as F

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch marsh north ocean pines".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, class string, n long, key string, line int"


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def prose(seed, n, lines=1):
    draw = random.Random(seed)
    out = [draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n)]
    step = max(1, n // lines)
    return "\n".join(" ".join(out[i : i + step]) + "." for i in range(0, n, step))


def made_up(spark, texts, sources=("one", "two", None)):
    """A table of documents with columns whose names clash with those used inside the operators."""
    rows = [(i, t, None, sources[i % len(sources)], None, "x", 5, None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "  \n\t ", "one", "a b c d", "é" * 3000, "word " * 5000, "tie tie tie", "tie tie tie", "\n\n"]


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def repeated(spark, texts):
    """Each row twice, and one row without an id."""
    df = made_up(spark, texts)
    return df.union(df).union(df.where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long")))
