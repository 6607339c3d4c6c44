import math
import random

import numpy as np

from panelforge.llm.language_model import (
    CLASSES,
    GROUP,
    SIDE,
    WindowNetwork,
    _class_sums,
    document_scores,
    frequent_words,
    score_classes,
    scored_documents,
    train_network,
    word_classes,
)
from tests.llm.rows import documents

#: A made-up language in which every word tells its neighbours.
ORDER = "the red fox sees a blue bird near some old trees while rain falls on grey stones".split()


def sentence(start: int, n: int) -> str:
    return " ".join(ORDER[(start + i) % len(ORDER)] for i in range(n))


def test_unseen_ordered_texts_score_above_shuffled_ones(spark):
    docs = documents(spark, [(i, sentence(i, 200)) for i in range(100)])
    frequent = frequent_words(docs)
    network = train_network(word_classes(docs, frequent), passes=4)
    mixed = sentence(3, 90).split()
    random.Random(1).shuffle(mixed)
    unseen = [(1, sentence(5, 93)), (2, " ".join(mixed)), (3, None), (4, ""), (5, "fox"), (5, "fox")]
    rows = score_classes(word_classes(documents(spark, unseen), frequent), network).collect()
    score = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(unseen)
    assert score[1]["mean_log_likelihood"] > score[2]["mean_log_likelihood"] + 1
    assert (score[3]["n_words"], score[3]["log_likelihood"], score[3]["mean_log_likelihood"]) == (0, 0.0, None)
    assert score[4]["n_words"] == 0 and score[5]["log_likelihood"] < 0


def test_empty_table(spark):
    classes = word_classes(documents(spark, []), {})
    assert score_classes(classes, train_network(classes)).count() == 0


def test_rarer_words_count_by_their_share_of_their_class(spark, scratch_dir):
    # Made-up words: 200 fill the classes of single words; "zaab" and "zbbb" share one class.
    common = " ".join(f"w{i}" for i in range(200))
    rows = [(i, common) for i in range(20)] + [(20 + i, "w1 zaab w2") for i in range(7)] + [(30, "w1 zbbb w2"), (31, None)]
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    score = {r["doc_id"]: r["log_likelihood"] for r in scored_documents(spark, scratch_dir).collect()}
    assert len(score) == len(rows) and score[31] == 0
    assert math.isclose(score[20] - score[30], math.log(7), abs_tol=1e-4)


def test_every_word_place_is_learned(spark):
    docs = documents(spark, [(i, "one two three four five six seven eight") for i in range(4000)])
    classes = word_classes(docs, frequent_words(docs))
    assert score_classes(classes, train_network(classes)).first()["mean_log_likelihood"] > -0.5


def test_network_equals_a_plain_statement():
    draw = np.random.default_rng(1)
    network = WindowNetwork.fresh()
    network.member_bias += draw.normal(size=network.member_bias.shape).astype(np.float32)
    documents = [draw.integers(0, CLASSES, n, dtype=np.uint8).tobytes() for n in (3, 0, 1300, 1)]

    def plain(document):
        padded, total = [CLASSES] * SIDE + list(document) + [CLASSES] * SIDE, 0.0
        for at, target in enumerate(document, SIDE):
            window = padded[at - SIDE : at] + padded[at + 1 : at + 1 + SIDE]
            hidden = np.tanh(sum(network.tables[place, c] for place, c in enumerate(window)))
            groups = np.exp(hidden @ network.groups + network.group_bias)
            own = slice(target // GROUP * GROUP, (target // GROUP + 1) * GROUP)
            members = np.exp(hidden @ network.members[:, own] + network.member_bias[target // GROUP])
            total += math.log(groups[target // GROUP] / groups.sum() * members[target % GROUP] / members.sum())
        return total

    assert np.allclose(document_scores(network, documents), [plain(d) for d in documents], rtol=1e-4)
    assert document_scores(network, []).tolist() == []


def test_slopes_are_summed_for_each_class_at_each_place():
    draw = np.random.default_rng(2)
    windows = draw.integers(0, CLASSES + 1, (300, 2 * SIDE)).astype(np.int16)
    windows[:100] = 5
    rows = draw.normal(size=(300, 32)).astype(np.float32)
    sums = _class_sums(windows, rows)
    for place in range(2 * SIDE):
        for c in (0, 5, *windows[100:110, place], CLASSES):
            assert np.allclose(sums[place, c], rows[windows[:, place] == c].sum(axis=0), atol=1e-4)
