"""Small documents made up for the tests, odd ones included."""

import random

LONG = "lorem ipsum dolor sit amet " * 4000

#: (doc_id, text, lang, source); the extra columns of ``frame`` clash with names that operators use.
ODD = [
    (1, "The quick brown fox jumps over the lazy dog.", "en", "a"),
    (2, "The  quick brown\nfox jumps over the lazy dog.", "en", "a"),
    (3, None, None, None),
    (4, "", "en", "b"),
    (5, " \t\n", "en", "b"),
    (6, LONG, "la", "b"),
    (7, "é😀 ñandú ß", "es", "c"),
    (8, "The quick brown fox jumps over the lazy dog.", "en", "c"),
    (9, "one", "en", "a"),
]


def prose(rng: random.Random, words: int, longest: int = 4) -> str:
    """Invented prose of random syllables, ``longest`` to a word at most."""
    parts = "ba ce di fo gu la me ni po ru sa te vi zo".split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, longest))) for _ in range(words))


def frame(spark, rows):
    """Documents with columns whose names operators use themselves."""
    schema = "doc_id long, text string, lang string, source string, id long, kept string, digest int, row int"
    return spark.createDataFrame([(*row, 0, "x", 1, None) for row in rows], schema)
