"""Small made-up documents with everything that goes wrong in real ones."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, component_id string, counts int, repeats int"


def odd_rows(seed=0, n=60):
    """Copies, near copies, shared passages, nulls, empty and long texts; columns that clash with results'."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", "é", "a"] + [f"w{i}" for i in range(300)]

    def prose(k):
        return " ".join(rng.choices(vocabulary, k=k))

    passage, copied = prose(40), prose(120)
    texts = [None, None, "", " \n\t ", "one", "Two words", "x" * 5000, prose(6000), "a b " * 300, copied, copied]
    while len(texts) < n:
        kind = rng.randrange(4)
        if kind == 0:
            words = copied.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        elif kind == 1:
            texts.append(f"{prose(rng.randrange(30))}\n{passage}\n{prose(rng.randrange(30))}")
        else:
            texts.append(prose(rng.randrange(1, 200)))
    rng.shuffle(texts)
    return [(i, t, None, "s", None if t is None else len(t), "x", None, i, None) for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
