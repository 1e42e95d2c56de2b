"""The character model against a plain Python version, and verdicts on random letters in several scripts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from leadflow.llm.charmodel import CHAR_BITS, ORDER, CharacterModel, discounts, ngram_codes
from leadflow.llm.quality import judge_documents
from leadflow.llm.wordhash import text_slices

#: Words of ordinary language, from which the tests build texts.
WORDS = {
    "ru": "время человек который дело жизнь день рука работа слово место вопрос лицо друг сторона страна мир случай голова ребёнок сила конец вид система часть город отношение женщина деньги земля машина".split(),
    "el": "χρόνος άνθρωπος ημέρα ζωή χέρι δουλειά λέξη μέρος ερώτηση πρόσωπο φίλος πλευρά χώρα κόσμος κεφάλι παιδί δύναμη τέλος σύστημα πόλη σχέση γυναίκα χρήμα γη μηχανή νερό σπίτι δρόμος".split(),
    "zh": "时间 人民 生活 工作 问题 国家 世界 朋友 孩子 城市 系统 关系 学校 老师 学生 社会 经济 发展 文化 历史 科学 技术 政府 公司 市场 产品 质量 服务 信息 网络".split(),
    "en": "time person year way day thing man world life hand part child eye woman place work week case point government company number group problem fact".split(),
}


def plain_model(texts, most_ngrams):
    """Probability function of a text and a place, by dictionaries over whole strings."""
    counts, holders = Counter(), defaultdict(set)
    for text in texts:
        padded = " " * (ORDER - 1) + text
        for k in range(len(text)):
            counts[padded[k:k + ORDER]] += 1
            holders[padded[k:k + ORDER]].add(text)
    levels = {}
    for length in range(ORDER, 0, -1):
        taken = discounts([sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)])
        total, seen, held = sum(counts.values()), Counter(), defaultdict(float)
        own = {g: n - taken[min(n, 3) - 1] for g, n in counts.items() if len(holders[g]) > 1 and n * most_ngrams >= total}
        for g, n in counts.items():
            seen[g[:-1]] += n
        for g, x in own.items():
            held[g[:-1]] += x
        levels[length] = own, seen, dict(held)
        shorter, wider = Counter(), defaultdict(set)
        for g in counts:
            shorter[g[1:]] += 1
            wider[g[1:]] |= holders[g]
        counts, holders = shorter, wider

    def probability(gram):
        result = 2.0**-CHAR_BITS
        for length in range(1, ORDER + 1):
            own, seen, held = levels[length]
            g = gram[ORDER - length:]
            if g[:-1] in held:
                result = own.get(g, 0) / seen[g[:-1]] + (1 - held[g[:-1]] / seen[g[:-1]]) * result
        return result

    return lambda text: [probability((" " * (ORDER - 1) + text)[k:k + ORDER]) for k in range(len(text))]


@pytest.mark.parametrize("most_ngrams", [1 << 22, 300])
def test_probabilities_match_plain_version(spark, most_ngrams):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choice(WORDS[lang]) for _ in range(rnd.randint(1, 30))) for lang in WORDS for _ in range(12)]
    texts += ["a", "\U00020001 time", texts[0]]
    model = CharacterModel.fit(spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string").repartition(3), most_ngrams=most_ngrams)
    assert all(len(level.ngrams) <= most_ngrams for level in model.levels)
    expected = plain_model(texts, most_ngrams)
    for part in text_slices(pa.array([*texts, "unseen wörd"])):
        found, first = model.probability(ngram_codes(part)[0]), ngram_codes(part)[1]
        for row in range(part.n_rows):
            assert np.allclose(found[first[row]:first[row + 1]], expected(part.text_bytes(row).decode()), rtol=1e-4, atol=1e-9)


def test_probabilities_of_a_context_add_up_to_one(spark):
    texts = ["abab abba", "baba abab", "abba baab"]
    model = CharacterModel.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    context = sum(ord(c) << CHAR_BITS * (k + 1) for k, c in enumerate("bab"))
    assert math.isclose(model.probability(np.arange(1 << CHAR_BITS, dtype=np.uint64) + np.uint64(context)).sum(), 1, rel_tol=1e-4)


def test_random_letters_are_rejected_in_every_script(spark):
    rnd, rows = random.Random(5), []
    for lang, words in WORDS.items():
        letters = sorted(set("".join(words)))
        for k in range(130):
            text = [rnd.choice(words) for _ in range(rnd.randint(80, 200))]
            if k < 15:  # made-up nonsense: the same word lengths with letters drawn at random
                text = ["".join(rnd.choice(letters) for _ in word) for word in text]
            rows.append((len(rows), lang, k >= 15, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, real boolean, text string")
    assert [r.doc_id for r in judge_documents(docs).collect() if r.quality.kept != r.real] == []
