"""Small corpora made up for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row int"


def rows_of(texts, sources=("a", "b", None, "é")):
    """Documents with extra columns whose names also occur inside the operators."""
    return [(k, t, "en", sources[k % len(sources)], None if t is None else len(t), "x", k) for k, t in enumerate(texts)]


def random_texts(count, seed=1, words=400, longest=80):
    """Texts of random words; some are copies, some differ in a word or in case."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        if texts and rng.random() < 0.4:
            base = rng.choice(texts).split(" ")
            if rng.random() < 0.6:
                base[rng.randrange(len(base))] = f"w{rng.randrange(words)}"
            texts.append(" ".join(base).upper() if rng.random() < 0.2 else " ".join(base))
        else:
            texts.append(" ".join(f"w{int(words * rng.random() ** 2)}" for _ in range(rng.randint(1, longest))))
    return texts


def odd_texts():
    return [None, "", " \t\n", "one", "One", "É é", "the \x0b same words", "the same words", "long " * 30_000]
