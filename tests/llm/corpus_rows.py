"""Small documents made up for the tests, with the odd cases every corpus job must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random texts with copies, near copies, shared passages, repeated rows, NULLs, and empty and long texts."""
    r = random.Random(seed)
    words = ["the", "of", "river", "stone", "über", "Ñandú", "light", "17", "x|y", "walks", "slowly", "home", "again"]

    def line(k: int) -> str:
        return " ".join(r.choice(words) + r.choice(["", "", "s", "ing"]) for _ in range(k))

    passage = line(60)
    texts = ["\n".join(line(r.randint(5, 40)) for _ in range(r.randint(1, 6))) for _ in range(n)]
    texts[5] = texts[4]
    texts[7] = texts[6][:-1] + "!"
    texts[9], texts[11] = f"{line(9)} {passage} {line(5)}", f"{passage}\n{line(30)}"
    texts[12] = "a" * 700
    texts[13] = line(4000)
    texts[14:17] = [None, "", " \n\t "]
    rows = [(i, t, r.choice(["en", "de", None]), r.choice(["web", "web", None]), len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (3, "another version of document three", "en", "web", 33), (None, texts[20], None, None, None)]
