"""Small documents made up for the tests, with nulls, ties, repeats and clashing columns."""

import random

SCHEMA = "doc_id long, text string, source string, score int, row int"


def documents(seed: int = 1, count: int = 60) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(40)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    shared = [line(15) for _ in range(3)] + ["  " + line(15).upper() + "\t"]
    rows = []
    for i in range(count):
        text = "\n".join(rng.choice(shared) if rng.random() < 0.4 else line(rng.randint(1, 30)) for _ in range(4))
        rows.append((i, text, rng.choice(["a", "b", "é", None]), i, i))
    rows += [(count + i, t, "a", None, 0) for i, t in enumerate(
        [None, "", " ", "\n\n", "x", rows[0][1], rows[0][1], rows[1][1] + " z", "日本語 テキスト" * 9, line(30_000)])]
    return rows
