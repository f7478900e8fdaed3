import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCS, ODD_TEXTS, documents
from wardline.llm.hashing import chunks, word_features
from wardline.llm.language_id import codewords, identify_languages, train_languages
from wardline.llm.quality import FollowTheRegularisedLeader, quality_score, train_quality

SYLLABLES = {"aa": "ka lo mi ne", "bb": "ßu öl mir ke", "cc": "tra ka vèr no", "dd": "zi zo lo pa"}


def invented(rng, language, words):
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = [(i, invented(rng, lang, 20), lang, "s", None) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=600))]
    return spark.createDataFrame([*rows, (None, None, None, None, None), (601, "ka lo", None, None, None)], DOCS)


def test_language_of_unseen_texts(spark, corpus):
    model = train_languages(corpus.filter("doc_id < 300"))
    rows = identify_languages(corpus.filter("doc_id >= 300"), model).join(corpus, "doc_id").filter("lang IS NOT NULL").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_text_without_letters_is_undetermined(spark, corpus):
    model = train_languages(corpus)
    texts = [None, "", "12 34 !?", "\n", "½ ② 12 Ⅷ", *ODD_TEXTS, "ka lo mi " * 3 + "zi zo pa " * 3]
    rows = {r.doc_id: r for r in identify_languages(documents(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        assert (rows[i].lang_pred == "und") == (not any(unicodedata.category(c)[0] == "L" for c in text or ""))
        assert rows[i].lang_pred in {"und", *SYLLABLES}
    assert rows[0].score == 0
    assert rows[len(texts) - 1].score < 1


def test_one_language_and_none(spark, corpus):
    docs = documents(spark, ["ka lo", None])
    one = identify_languages(docs, train_languages(corpus.filter("lang = 'aa'"))).collect()
    assert {r.lang_pred for r in one} == {"aa", "und"}
    none = identify_languages(docs, train_languages(corpus.limit(0))).collect()
    assert {r.lang_pred for r in none} == {"und"}
    assert identify_languages(docs.limit(0), train_languages(corpus)).count() == 0


def test_codewords_differ_in_many_bits():
    for languages in (2, 4, 30):
        code = codewords(languages)
        distances = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(distances) >= 3
        assert (abs(code.sum(axis=0)) < languages).all()


def score_quality(docs, weights):
    return docs.select("doc_id", quality_score(docs.sparkSession, weights)(F.col("text")).alias("score"))


def test_quality_learns_junk_it_has_not_seen(spark):
    rng = random.Random(2)
    clean = [invented(rng, "aa", 40) for _ in range(300)]
    repeated = [" ".join(w for w in invented(rng, "bb", 5).split() for _ in range(9)) for _ in range(150)]
    signs = [invented(rng, "cc", 40).replace(" ", "!! ") for _ in range(150)]
    texts = clean + repeated + signs
    labels = [(i, int(i < 300)) for i in range(600)]
    rng.shuffle(labels)
    learn, test = labels[:400], dict(labels[400:])
    frame = spark.createDataFrame([*learn, (None, 1), (3, None), (700, 1)], "doc_id long, label int")
    docs = documents(spark, texts)
    rows = score_quality(docs, train_quality(docs, frame, bits=14)).collect()
    assert np.mean([(r.score >= 0.5) == test[r.doc_id] for r in rows if r.doc_id in test]) > 0.98
    odd = score_quality(documents(spark, ODD_TEXTS), train_quality(docs, frame.limit(0), bits=14)).collect()
    assert [r.score for r in odd] == [0.5] * len(ODD_TEXTS)
    assert score_quality(docs.limit(0), np.zeros(5, np.float32)).count() == 0


def test_word_features_do_not_depend_on_neighbouring_documents():
    bodies = [(t or "").encode()[:9000] for t in ODD_TEXTS] + ["a b!! b é a".encode(), b"a b!! b"]
    document, feature, share = word_features(bodies, 12)
    for i, body in enumerate(bodies):
        _, alone, own = word_features([body], 12)
        assert sorted(zip(alone, own, strict=True)) == sorted(zip(feature[document == i], share[document == i], strict=True))
    assert [b for c in chunks(bodies, 100) for b in c] == bodies
    pairs = [word_features([text], 20)[1][-1] for text in (b"x x", b"some some", b"x y", b"y x")]
    assert pairs[0] == pairs[1] != pairs[2] == pairs[3]


def test_updates_follow_the_closed_form():
    """The weights minimise the summed linearised loss plus the learner's own penalties."""
    model = FollowTheRegularisedLeader(3, rate=0.5, l1=0.1, l2=0.2)
    rng = np.random.default_rng(0)
    slopes, weights = [], []
    for _ in range(20):
        x = rng.random(3)
        w = model.weights()
        p = 1 / (1 + np.exp(-(w[:3] @ x + w[3])))
        slopes.append((p - 1) * np.append(x, 1))
        weights.append(w)
        model.learn(np.arange(3), x, 1)
    slopes, weights = np.array(slopes), np.array(weights)
    roots = np.sqrt(np.vstack([np.zeros(4), np.cumsum(slopes**2, axis=0)]))
    strength = np.diff(roots, axis=0) / 0.5
    pull = slopes.sum(axis=0) - (strength * weights).sum(axis=0)
    want = np.where(abs(pull) <= 0.1, 0, -(pull - np.sign(pull) * 0.1) / (0.2 + (1 + roots[-1]) / 0.5))
    np.testing.assert_allclose(model.weights(), want)
