"""Made-up texts for the tests of the training-data operators."""

from __future__ import annotations

import random

WORDS = {
    "en": "the of and to in that was for with from this have are not but what all were when there can more other which their time will way about many then them these some her would make like him into has look two write".split(),
    "de": "der die und das nicht von sie ist des sich mit dem dass er es ein ich auf so eine auch als an nach wie im für man aber aus durch wenn nur war noch werden bei hat wir was wird sein einen welche sind oder zur um".split(),
}


def text(seed: int, words: int = 80, lang: str = "en") -> str:
    draw = random.Random(f"{seed}-{lang}")
    lines = [" ".join(draw.choices(WORDS[lang], k=10)).capitalize() + "." for _ in range(-(-words // 10))]
    return "\n".join(lines)


def edited(original: str, seed: int, changes: int) -> str:
    """A copy with some words replaced."""
    draw, words = random.Random(seed), original.split(" ")
    for at in draw.sample(range(len(words)), changes):
        words[at] = f"changed{seed}"
    return " ".join(words)


#: doc_id, text, lang, source: nulls, no words, repeated rows, one long text. All invented.
ODD = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \n\t ", "en", "a"),
    (4, "123 !!", "de", None),
    (5, text(5), "en", "b"),
    (5, text(5), "en", "b"),
    (6, text(6, 30_000), "en", "b"),
    (7, text(7, lang="de"), "de", "c"),
    (8, "Ünïcödé \U0001f600 words", None, "c"),
]
SCHEMA = "doc_id long, text string, lang string, source string"
