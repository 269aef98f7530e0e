import random

from pyspark.sql import functions as F

from relata.llm.language import gram_counts, learn_profiles, predicted_language

# Common words of three languages, from which the test makes up its texts.
WORDS = {
    "de": "der die das und nicht ein eine ist mit auf für sich auch werden über schon zwischen straße".split(),
    "en": "the and that with this from which have been their would about there thing where through".split(),
    "fr": "le la les des une est que dans pour pas sur avec tout mais être cette où même chose deux".split(),
}


def made_up(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    rows = [(lang, made_up(rng, lang, rng.randint(8, 60)), i % 3 == 0) for i in range(60) for lang in WORDS]
    docs = spark.createDataFrame(rows + [(None, "the the", False)], "lang string, text string, held_out boolean")
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    assert profiles.languages == sorted(WORDS)
    held_out = docs.where("held_out").select("lang", predicted_language(F.col("text"), profiles).alias("p"))
    scored = held_out.select("lang", "p.lang", "p.score").toDF("lang", "found", "score").collect()
    assert sum(r.lang == r.found for r in scored) >= 0.98 * len(scored)
    assert all(0 <= r.score <= 1 for r in scored)


def test_grams_stay_inside_words():
    def letters(text):
        return {code for code in gram_counts(text)[0]}

    assert letters("ab, AB") == letters("ab")
    assert letters("ab cd") == letters("ab") | letters("cd")
    assert not letters("12 .!") and not letters(None)
    assert sum(gram_counts("ab")[1]) == 2 + 3 + 2


def test_texts_without_letters_are_undetermined(spark, odd_docs):
    profiles = learn_profiles(odd_docs)
    found = odd_docs.select("text", predicted_language(F.col("text"), profiles).alias("p")).collect()
    for r in found:
        assert (r.p.lang == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert profiles.closest("\u0301\u0300") == ("und", 0.0)  # marks alone
    nothing = learn_profiles(odd_docs.limit(0))
    assert odd_docs.select(predicted_language(F.col("text"), nothing).alias("p")).where("p.lang != 'und'").isEmpty()
