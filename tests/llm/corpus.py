"""Small documents, made up for the tests, and plain-Python readings of the rules."""

from __future__ import annotations

import random
import re

BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern=BLANK_WORDS):
    return pattern.findall((text or "").translate(SMALL))


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n))


def documents(seed=1):
    """(doc_id, text): prose, exact copies, near copies, and odd rows."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(30, 200), 2000) for _ in range(60)]
    for base in list(texts[:12]):
        for _ in range(rng.randint(1, 6)):
            copy = base.split(" ")
            for _ in range(rng.randint(0, max(1, len(copy) // 12))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            texts.append(" ".join(copy))
    texts += [None, "", " \n\t", "one", "One", "one two", "ONE two\n", "a b c", "a\x0bb c", "é É", "é é",
              "long " + "z" * 500, "long " + "Z" * 500, prose(rng, 6000, 3000)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=10))
