"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random


def made_up_documents(seed: int = 1, count: int = 60) -> list[tuple[int, str | None]]:
    """Random words with copies, near copies, shared passages and odd texts (all invented for the tests)."""
    rng = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "ру", "té", "X") for b in ("n", "ra", "st", "vé", "7")]

    def prose(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice((" ", " ", " ", ", ", "\n", "  ", "\t")) for _ in range(n))

    passage = prose(30)
    texts: list[str | None] = [None, "", " \n ", "one", "!!!", "to " * 40, "word " * 3000 + passage, "a" * 5000]
    for i in range(count):
        kind = i % 6
        if kind == 0 and len(texts) > 12:
            texts.append(rng.choice(texts))
        elif kind == 1 and len(texts) > 12:
            words = (rng.choice([x for x in texts if x]) or "").split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        elif kind == 2:
            texts.append(prose(rng.randrange(20)) + passage[: rng.randrange(len(passage))] + prose(20))
        else:
            texts.append(prose(rng.randrange(1, 120)))
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


def documents_frame(spark, rows, parts: int = 3):
    """The documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, x, 1, "x") for i, x in rows], "doc_id long, text string, id int, spans string").repartition(parts)
