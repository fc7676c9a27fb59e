"""Documents made up for the tests: copies, near copies, nulls, empty and long texts, and columns with clashing names."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, n long, class string, digest string, row int, value string, word int"


def texts(seed: int = 1, many: int = 60) -> list[str | None]:
    pick = random.Random(seed)
    words = ["".join(pick.choices("abdeilnorstéß", k=pick.randint(2, 7))) for _ in range(400)]
    found: list[str | None] = [None, "", " \n\t", "One", "one two", "ONE  two\n", "x" * 5000, "a b c " * 3000, "no\x00 end\x1f here\xa0"]
    for _ in range(many):
        own = pick.choices(words, k=pick.randint(1, 120))
        found.append(" ".join(own))
        if pick.random() < 0.5:
            found.append(" ".join(own).replace(" ", "\n", 2) + pick.choice(["", " ", "."]))
        if pick.random() < 0.5:
            own[pick.randrange(len(own))] = "Changed!"
            found.append("  ".join(own))
    return found


def documents(spark, found: list[str | None] | None = None):
    found = texts() if found is None else found
    rows = [(k, x, 1, "c", "d", 2, "v", 3) for k, x in enumerate(found)]
    return spark.createDataFrame(rows, COLUMNS)
