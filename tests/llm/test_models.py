"""Language identification and toxicity on held-out made-up texts."""

import random

from pyspark.sql import functions as F

from lapsewatch.llm import language_id, toxicity

SYLLABLES = {"aa": ["ba", "lo", "mi", "ta"], "bb": ["sch", "ung", "eit", "ger"], "cc": ["ción", "es", "que", "os"]}


def text(lang, seed, n=60):
    """Invented text of an invented language."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


ODD = [(900, None), (901, ""), (902, "123 !?"), (903, " \n"), (904, "é")]


def test_languages_of_held_out_texts(spark):
    known = [(text(x, k), x) for x in SYLLABLES for k in range(30)] + [(None, "aa"), (text("aa", 1), None)]
    learned = language_id.learn_dictionaries(spark.createDataFrame(known, "text string, lang string"))
    assert list(learned) == ["aa", "bb", "cc"]
    # Copies of one text don't crowd out the others.
    copied = known + [(text("aa", 0), "aa")] * 600
    assert language_id.learn_dictionaries(spark.createDataFrame(copied, "text string, lang string")) == learned
    held = [(k, text(x, 1000 + k, 8 + k), x) for k, x in enumerate(sorted(SYLLABLES) * 10)]
    docs = spark.createDataFrame([(k, t, x) for k, t, x in held] + [(k, t, None) for k, t in ODD],
                                 "doc_id long, text string, language string")
    found = {r.doc_id: r for r in language_id.identify_language(docs, learned).collect()}
    assert sum(found[k].language == x for k, _, x in held) >= 29
    assert all(found[k].language == "und" and found[k].language_score == 0 and not found[k].language_sure
               for k in (900, 901, 902, 903))
    assert found[904].language in SYLLABLES
    assert all(0 <= r.language_score <= 1 for r in found.values())
    assert language_id.identify_language(docs.limit(0), learned).count() == 0


def test_toxicity_of_held_out_texts(spark):
    # Invented insults stand in for real ones.
    insults = ["zorgface", "blemhead", "zorgfaces"]

    def labelled(k):
        rng, toxic = random.Random(k), int(k % 4 == 0)
        w = text("aa" if k % 2 else "bb", k, 30).split()
        if toxic:
            w.insert(rng.randrange(30), rng.choice(insults).upper() + ",")
        return k, " ".join(w), "aa" if k % 2 else "bb", toxic

    rows = spark.createDataFrame([labelled(k) for k in range(240)] + [(999, None, None, 1), (998, "x", "aa", None)],
                                 "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(rows, rows)
    held = [labelled(k) for k in range(1000, 1100)]
    docs = spark.createDataFrame([r[:2] for r in held] + ODD, "doc_id long, text string")
    found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum((found[r[0]] >= toxicity.THRESHOLD) == r[3] for r in held) >= 97
    assert len(found) == 105 and all(0 <= found[k] < toxicity.THRESHOLD for k, _ in ODD)
    # Without labels nothing counts as toxic.
    unlearned = toxicity.fit_toxicity(rows.limit(0), rows)
    assert all(0 <= r.toxicity < toxicity.THRESHOLD for r in toxicity.score_toxicity(docs, unlearned).collect())


def test_toxicity_learns_from_every_labelled_text(spark):
    # Each toxic text has an invented insult that no other one has.
    rng = random.Random(5)
    insults = ["".join(rng.choices("bdfgklmnprstvz", k=9)) for _ in range(6000)]
    rows = [(k, f"{text('aa', k, 4)} {word} {text('aa', -k - 1, 4)}", "aa", 1) for k, word in enumerate(insults)]
    rows += [(k, text("aa", k, 9), "aa", 0) for k in range(10_000, 25_000)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(known, known)
    found = toxicity.score_toxicity(known, model).where((F.col("toxicity") >= toxicity.THRESHOLD) != (F.col("toxic") == 1))
    assert found.count() <= 200
