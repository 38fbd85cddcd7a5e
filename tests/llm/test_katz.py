"""Katz scores against the definition, computed word by word."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from metalore.llm import katz

END = "</s>"


def definition(texts: list[tuple[str | None, bool]]):
    """Probability of a word after a history by a model of the learned texts, and the learned words."""
    words, pairs = Counter(), Counter()
    for text, learned in texts:
        if learned:
            own = [*(text or "").lower().split(), END]
            words.update(own)
            pairs.update(zip([END, *own], own))
    of_words, of_pairs = (katz.discounts(dict(Counter(c.values()))) for c in (words, pairs))
    total = sum(words.values())
    single = {w: n * of_words.get(n, 1.0) / (total + 1) for w, n in words.items()}
    unknown = 1 - sum(single.values())
    followers = defaultdict(dict)
    for (history, word), n in pairs.items():
        followers[history][word] = n * of_pairs.get(n, 1.0) / (words[history] + 1)

    def probability(word: str, history: str) -> float:
        seen = followers[history]
        if word in seen:
            return seen[word]
        left = (1 - sum(seen.values())) / (1 - sum(single[w] for w in seen))
        return left * single.get(word, unknown)

    return probability, words


@pytest.mark.parametrize("part_keys", [4_000_000, 50])
def test_scores_follow_the_definition(spark, monkeypatch, part_keys):
    monkeypatch.setattr(katz, "_PART_KEYS", part_keys)
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    texts = [(" ".join(draw.choices(vocabulary, weights, k=draw.randint(0, 40))), i % 5 > 0) for i in range(80)]
    texts += [(None, True), ("", False), ("NEW words w1", False), texts[1], texts[1]]
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "id int, text string, keep boolean").repartition(5)
    got = {r.id: r.score for r in katz.score_texts(table, F.col("keep")).collect()}
    probability, words = definition(texts)
    for i, (text, _) in enumerate(texts):
        own = [*(text or "").lower().split(), END]
        assert got[i] == pytest.approx(sum(math.log10(probability(w, h)) for h, w in zip([END, *own], own)), abs=1e-6)
    for history in [*words, "never seen"]:
        assert sum(probability(w, history) for w in [*words, "unknown"]) == pytest.approx(1)


def test_nothing_to_score_or_to_learn(spark):
    none = spark.createDataFrame([], "id int, text string")
    assert katz.score_texts(none, F.lit(True)).collect() == []
    one = katz.score_texts(spark.createDataFrame([(1, "a b")], "id int, text string"), F.lit(False)).first()
    assert (one.n_tokens, one.n_known, one.train_tokens) == (3, 0, 0)
