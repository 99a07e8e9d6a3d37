"""Small made-up corpora for the corpus operators: invented words, copies, edits and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, id string"


def corpus(seed: int = 1, size: int = 120) -> list[tuple]:
    """Documents with exact and near copies, shared lines, nulls, empty and odd texts, a repeated row and clashing extra columns."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéü") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    shared = [" ".join(rng.choice(vocabulary) for _ in range(8)) for _ in range(6)]
    texts: list[str | None] = []
    for _ in range(size):
        kind = rng.random()
        if texts and kind < 0.35 and (base := rng.choice(texts)):
            words = base.split(" ")
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
            continue
        lines = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 25))) for _ in range(rng.randint(1, 6))]
        lines += [rng.choice(["", "  ", "\t"]) + (x.upper() if rng.random() < 0.3 else x) for x in rng.sample(shared, rng.randint(0, 3))]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    texts += [None, "", " \n\t ", "one", "One", "two words", "\n\n", "a b c d e f g h i j " * 40, "É é ß", "x" * 5000]
    rows = [(i * 3, t, rng.choice(["en", "fr", None]), "s", len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[5]]
