"""Small made-up documents for tests, odd rows included."""

import random

SCHEMA = "doc_id bigint, text string, source string, size string, key int, shard string"


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random word texts with exact copies, edited copies, shared passages and odd texts."""
    rng = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "nu", "re") for b in ("", "st", "ra", "Po", "é", "x1", "'s", ",")]
    write = lambda words: " ".join(rng.choice(vocabulary) for _ in range(words))
    passage, texts = write(60), []
    for i in range(n):
        kind = i % 6
        if kind == 1 and texts:
            text = rng.choice(texts)
        elif kind == 2 and texts:
            words = rng.choice(texts).split(" ")
            words[rng.randrange(len(words))] = "edited"
            text = " ".join(words)
        elif kind == 3:
            text = f"{write(rng.randrange(40))}\n{passage}\t{write(rng.randrange(40))}"
        else:
            text = write(rng.choice((1, 4, 5, 6, 30, 80, 300)))
        texts.append(text)
    texts += [None, "", " \t\n", "one", "one", "ONE", "a " * 500, "a " * 499, "\u00a0 x\u2003y", "w" * 5000, write(20_000), "z\x1cz <|endoftext|> Z\x01"]
    rows = [(i, text, rng.choice(("a", "b", "é", None)), "clash", 7, None) for i, text in enumerate(texts)]
    return rows
