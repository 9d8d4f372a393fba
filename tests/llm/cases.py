"""Small corpora that the tests build, with plain Python versions of what the operators compute."""

import random
import re

SPACE = re.compile("[ \t-\r]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# ``size`` and ``n_words`` clash with columns that operators add.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, n_words string, row string"


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def prose(seed, n, vocabulary=300):
    """Invented text; equal seeds give equal text."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}{rng.choice('aeé')}" for _ in range(n))


def corpus():
    """Made-up documents: copies, near copies, shared passages, NULLs, repeated rows and odd texts."""
    shared = prose("shared", 40)
    texts = [prose(k, 60 + 7 * k) for k in range(8)]
    texts += [texts[0], texts[0], texts[1].replace("w1", "W1"), texts[2] + " tail", texts[3][:-40]]
    texts += [f"{prose(100 + k, 30)}\n{shared}\n{prose(200 + k, 30)}" for k in range(5)]
    texts += [None, "", "   \n\t ", "one", "one", "One two", "a b c d e", "a b c d e f", "x " * 40, "é ß 日本 🙂",
              "same line\nsame line\n\nother", prose(9, 3000), "a\x0bb\x0cc\rd"]
    docs = [(k, t, "en" if k % 2 else "fr", None if k % 7 == 3 else f"s{k % 3}", None, "kept", None, "r")
            for k, t in enumerate(texts)]
    return docs + [docs[5], docs[18]]
