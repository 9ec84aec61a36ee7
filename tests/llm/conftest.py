import random

import pytest

SYLLABLES = ["an", "ti", "or", "the", "es", "ou", "re", "in", "at", "sh", "ed", "ly"]


def prose(seed, words):
    """Repeatable invented text."""
    r = random.Random(str(seed))
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words))


def edited(text, seed, changes):
    """``text`` with some words replaced."""
    r, words = random.Random(str(seed)), text.split(" ")
    for i in r.sample(range(len(words)), min(changes, len(words))):
        words[i] = f"new{r.randint(0, 999)}"
    return " ".join(words)


@pytest.fixture(scope="session")
def corpus():
    """(doc_id, text) rows with exact and near copies, a common passage, and odd texts."""
    rows, passage = [], prose("passage", 40)
    for k in range(25):
        rows.append(prose(k, 20 + 15 * k))
    for k in range(8):
        rows += [edited(rows[10 + k], s, 1 + s) for s in range(5)]
    rows += [rows[3], rows[3], rows[20], rows[3].upper(), " " + rows[4] + "\n"]
    rows += [prose(("with", k), 12) + " " + passage + "\n" + prose(("after", k), 9) for k in range(6)]
    rows += [edited(passage, ("p", k), 1) for k in range(30)]
    rows += [None, None, "", "", "  \n\t", "one", "One", "one two", "one  two", "a b c d", "a b c d e", "a b c d e f",
             "é ü ñ 漢字 😀", "same same same same same same same same", prose("long", 6000)]
    random.Random(5).shuffle(rows)
    return [(3 * k + 1, t) for k, t in enumerate(rows)]
