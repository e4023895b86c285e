"""Small tables and plain versions of what the operators compute."""

import random
import re

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "ne", "vi") for b in ("ran", "del", "pos", "tum", "gri")]

#: Made-up texts that tend to break text code.
ODD_TEXTS = [None, "", " ", "\n\t\r\x0b\x0c", "one", "two words", "   no break", "é", "\U0001f600 face",
             "a\x00b zero", "word " * 3000, "x" * 70000, "%%% &&& ###", "A\tB\nC"]


def words(text):
    return [w.decode() for w in WORD.findall((text or "").encode())]


def made_up(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(VOCABULARY) for _ in range(n))


def documents(spark, texts, extra="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), extra)
