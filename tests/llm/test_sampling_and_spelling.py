"""Drawing like a target, longest-match encoding and spelling variants against plain computations."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tracklake.llm import spelling_variants as spelling
from tracklake.llm.checksums import joined_crc32
from tracklake.llm.longest_matches import match_digests
from tracklake.llm.target_sampling import draw_like_target
from tracklake.llm.token_files import read_documents, write_token_files

TOKENIZER = "byte_bpe_50k.json"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _docs(spark, texts):
    """Rows with further columns whose names operators also use for their results."""
    return spark.createDataFrame([(i, text, -1, -2, "kept") for i, text in enumerate(texts)], "doc_id long, text string, n long, weight int, word string")


def test_sums_of_joined_strings():
    first, second = [b"abc", b"", b"x" * 100, b"a"], [b"de", b"q" * 3000, b"", b"b"]
    sums = lambda strings: np.array([zlib.crc32(each) for each in strings], np.uint32)
    joined = joined_crc32(sums(first), sums(second), np.array([len(each) for each in second]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(first, second)]


def _drawn(texts, target, percent=25, buckets=10_000):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _lower(text))
        return len(words), [zlib.crc32(run.encode()) % buckets for run in words + [" ".join(pair) for pair in zip(words, words[1:])]]

    found = [features(text) for text in texts]
    corpus, wanted = Counter(b for _, runs in found for b in runs), Counter(b for text in target for b in features(text)[1])
    total, all_wanted = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (total + buckets) / ((corpus[b] + 1) * (all_wanted + buckets))))
    rows = []
    for i, (words, runs) in enumerate(found):
        weight = sum(map(gain, runs)) // len(runs) if runs else 0
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append((i, words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
    large = sorted((-score, i) for i, words, _, _, score in rows if words >= 20)
    ranks = {i: place for place, (_, i) in enumerate(large[:percent * len(large) // 100], 1)}
    return [(i, n, weight, score, ranks.get(i)) for i, _, n, weight, score in rows]


def test_draw_like_target(spark):
    chance = random.Random(8)
    texts = [" ".join(f"W{chance.randrange(60)}é" for _ in range(chance.randrange(10, 60))) for _ in range(120)]
    texts += [texts[0], None, "", " ..! ", "one", "Long " * 30_000]
    target = [" ".join(f"w{chance.randrange(9)}é" for _ in range(40)), None, ""]
    wanted = spark.createDataFrame([(i, text) for i, text in enumerate(target)], "item_id long, text string")
    got = draw_like_target(_docs(spark, texts), wanted).collect()
    assert sorted(map(tuple, got), key=lambda row: row[0]) == _drawn(texts, target)
    assert draw_like_target(_docs(spark, []), wanted).count() == 0
    assert draw_like_target(_docs(spark, texts), wanted.limit(0)).where("rank is not null").count() == len([row for row in _drawn(texts, []) if row[4]])


def _odd_texts():
    """Random characters in which merges compete, long runs, odd white space and a spelled-out special token."""
    chance = random.Random(1)
    letters = [" \n\t\x1c\x85\xa0abcdTHE  ll's12½é中🙂,.", "the an", "aab"]
    return ["".join(chance.choice(letters[k % 3]) for _ in range(chance.randrange(60))) for k in range(600)] + [
        "ab" * 9000, " " * 3000, "", None, "a<|endoftext|> b <|endoftext|>", "\r\n\r\n x", "word, word,  word \n word\n"]


def test_longest_matches_equal_merging(spark):
    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), _odd_texts()
    tokenizer = Tokenizer.from_file(path)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for row in match_digests(_docs(spark, texts), path).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256, row.is_exact) == (
            len(ids), digest(np.array(ids, "<u4").tobytes()), digest(decoded.encode()), True)
    assert match_digests(_docs(spark, []), path).count() == 0


def test_token_files_hold_the_ids_of_whole_texts(spark):
    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), _odd_texts()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for row in read_documents(write_token_files(_docs(spark, texts), path, 2)).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def _near(one, other):
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


@pytest.mark.parametrize("crowded", [spelling.CROWDED, 3])
def test_spelling_variants(spark, crowded, monkeypatch):
    monkeypatch.setattr(spelling, "CROWDED", crowded)  # 3 deals nearly every key's words into pieces
    chance, words = random.Random(2), {}
    for _ in range(40):
        word = "".join(chance.choice("abcàÿ÷") for _ in range(chance.randrange(5, 9)))
        words[word] = chance.choice([5, 40, 200, 1000])
        for _ in range(6):  # chains of ever rarer variants
            at = chance.randrange(len(word) + 1)
            word = word[:at] + chance.choice(["", "a", "b", "ÿ"]) + word[at + chance.randrange(2):]
            words.setdefault(word, chance.choice([4, 5, 25, 8, 125]))
    words["x" * 3000], words["x" * 2999] = 5, 25
    texts = [" ".join([word.capitalize() if word[0] in "abc" else word] * n) for word, n in words.items()] + [None, "", "1 2", "-"]
    counts = {word: n for word, n in words.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in counts if _near(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = [(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()]
    got = [tuple(row) for row in spelling.spelling_variants(_docs(spark, texts)).collect()]
    assert sorted(got) == sorted(expected) and any(row[2] not in (row[0], row[1]) for row in got)
    assert spelling.spelling_variants(_docs(spark, [])).count() == 0
