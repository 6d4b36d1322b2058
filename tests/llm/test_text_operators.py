"""Operators on texts against plain computations over small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracklake.llm import language_scores, near_duplicates
from tracklake.llm.benchmark_overlap import find_benchmark_overlap
from tracklake.llm.byte_pairs import SPLIT_PATTERN, byte_pairs, encode_documents, encoding_digests
from tracklake.llm.elias_fano import EliasFano
from tracklake.llm.key_index import KeyIndex
from tracklake.llm.language import UNDETERMINED, fit_languages, gram_counts, identify_languages
from tracklake.llm.language_scores import fit_word_model, score_texts
from tracklake.llm.near_duplicates import near_duplicate_classes
from tracklake.llm.personal_data import find_personal_data, redact_personal_data
from tracklake.llm.repeated_passages import remove_repeated_passages
from tracklake.llm.token_files import read_documents, write_token_files

DOCS = "doc_id long, text string, n_words int, row string"


def _docs(spark, texts):
    """Rows with further columns whose names operators also use for their results."""
    return spark.createDataFrame([(i, text, -1, "kept") for i, text in enumerate(texts)], DOCS)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Word lists with copies, edits and shared passages; then null, empty, blank and very long texts."""
    chance = random.Random(5)
    words = lambda n: [f"W{chance.randrange(400)}" for _ in range(n)]
    passages, out = [words(n) for n in (50, 55, 80)], []
    for _ in range(60):
        text = words(chance.randrange(40)) + chance.choice(passages) + words(chance.randrange(10))
        out += [text] * chance.choice([1, 1, 3])
        edited = list(text)
        edited[chance.randrange(len(text))] = "edit"
        out.append(edited)
    return [chance.choice([" ", "\n", " \t "]).join(text) for text in out] + [None, "", " \n", "one", "ONE", "To " * 3000]


def _repeated(texts, window=50):
    lists, first, out = [(text or "").encode().split() for text in texts], {}, []
    for i, words in enumerate(lists):
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k:k + window]), i)
    for i, words in enumerate(lists):
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = b" ".join(word for k, word in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("crowded", [256, 2])
def test_repeated_passages(spark, texts, crowded):
    got = remove_repeated_passages(_docs(spark, texts), crowded=crowded).drop("kept_text").collect()
    assert sorted(map(tuple, got)) == _repeated(texts)


@pytest.mark.parametrize("family", [near_duplicates.FAMILY, 2])
def test_near_duplicates(spark, texts, family, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FAMILY", family)  # 2 splits every larger family into blocks
    sets = []
    for text in texts:
        words = _lower(text).encode().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_duplicate_classes(_docs(spark, texts)).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), group[i]) for i in range(len(texts))]


def test_benchmark_overlap(spark, texts):
    items = [texts[0], texts[5][:60], "one", None, "...", "W1 w2"]
    word, windows = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"), {}
    for i, item in enumerate(items):
        words = word.findall(_lower(item))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(i))
    expected = []
    for i, text in enumerate(texts):
        words, hit, found = word.findall(_lower(text)), set(), set()
        for size in {len(window) for window in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    found |= windows[tuple(words[k:k + size])]
                    hit.update(range(k, k + size))
        expected.append((i, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted(map(tuple, find_benchmark_overlap(_docs(spark, texts), table).collect())) == expected


def test_byte_pairs_equal_the_reference_encoder(spark):
    path, chance = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), random.Random(1)
    coder = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_pairs(path).ranks, special_tokens={})
    letters = " \n\t\x1c\x85\xa0abcdTHE  ll's12½é中🙂,."
    odd = ["".join(chance.choice(letters) for _ in range(chance.randrange(60))) for _ in range(300)] + ["ab" * 900, " " * 3000, "", None]
    got = {row.doc_id: row for row in encode_documents(_docs(spark, odd), path).collect()}
    for i, text in enumerate(odd):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == coder.encode_ordinary(text or "") and got[i].is_exact
    assert {row.doc_id for row in encoding_digests(_docs(spark, odd), path).where("is_exact").collect()} == set(range(len(odd)))


def test_token_files_give_back_what_was_written(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(texts):
        size = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        expected.append((i, start, size))
        start += size
    got = read_documents(write_token_files(_docs(spark, texts), path, 2)).select("doc_id", "start", "n_tokens").collect()
    assert sorted(map(tuple, got)) == expected


def test_indexes_find_their_keys_and_no_others():
    keys = np.random.default_rng(0).choice(2**40, 5000, replace=False)
    assert sorted(KeyIndex.build(keys.astype(np.uint64)).slots(keys.astype(np.uint64))) == list(range(5000))
    keys.sort()
    coded = EliasFano.encode(keys[::2], 2**40)
    assert (coded.find(keys) == np.where(np.arange(5000) % 2, -1, np.arange(5000) // 2)).all()
    assert (coded.take(np.arange(2500)) == keys[::2]).all()


def test_successors_are_found_in_a_few_steps(tmp_path, monkeypatch):
    # Of four pairs the first has 3000 successors, the second none, and the third one that follows on the first's.
    successors = [list(range(0, 6000, 2)), [], [1], [0, 9999]]
    context = np.repeat(np.arange(4), list(map(len, successors)))
    shares = np.full(4, 50, np.uint8)
    language_scores.Shard.write(f"{tmp_path}/shard", np.array([3, 5, 8, 9]), shares, shares, context, np.concatenate(successors).astype(np.int64),
                                np.full(len(context), 25, np.uint8), 10_000)
    shard, takes, take = language_scores.Shard(f"{tmp_path}/shard"), [], EliasFano.take
    monkeypatch.setattr(EliasFano, "take", lambda self, places: takes.append(len(places)) or take(self, places))
    place, words = np.repeat(np.arange(4), 10_000), np.tile(np.arange(10_000), 4)
    expected = np.concatenate([np.isin(np.arange(10_000), own) for own in successors])
    assert shard.after(place, words) == pytest.approx(np.where(expected, 0.1, 0))
    assert len(takes) <= 4  # however many successors a pair has


@pytest.mark.parametrize("shard_tokens", [language_scores.SHARD_TOKENS, 1500])
def test_word_scores(spark, texts, shard_tokens, monkeypatch):
    monkeypatch.setattr(language_scores, "SHARD_TOKENS", shard_tokens)
    lists = [_lower(text).encode().split() + [None] for text in texts]
    learned = [words for i, words in enumerate(lists) if i % 3]
    counts, total = Counter(word for words in learned for word in words), sum(map(len, learned))
    pairs = Counter(pair for words in learned for pair in zip([None] + words, words))
    triples = Counter(triple for words in learned for triple in zip([None] + words, words, words[1:]))
    docs, by_longer = _docs(spark, texts), 0
    for row in score_texts(docs, fit_word_model(docs.where("doc_id % 3 != 0"))).collect():
        words = lists[row.doc_id]
        alone = [(counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1)) for word in words]
        after = [(pairs[before, word] + 50 * p) / (counts[before] + 50) for before, word, p in zip([None] + words, words, alone)]
        context = list(zip([None] + words, words))
        longer = after[:1] + [(triples[*pair, word] + 20 * p) / (pairs[pair] + 20) for pair, word, p in zip(context, words[1:], after[1:])]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[word] > 0 for word in words), total)
        assert row.base_score == pytest.approx(np.log10(alone).sum())
        assert abs(row.score - np.log10(longer).sum()) <= 0.041 * len(words)
        by_longer += row.doc_id % 3 == 0 and row.score > np.log10(after).sum() + 0.041 * len(words)
    assert by_longer > 10  # held-out texts that contexts of two words make likelier


def test_languages_of_held_out_texts(spark):
    chance = random.Random(3)
    letters = {"aa": "aeioulmn", "bb": "krstzüöß"}
    rows = []
    for i in range(200):
        lang = chance.choice(list(letters))
        rows.append((i, " ".join("".join(chance.choices(letters[lang], k=6)) for _ in range(12)), lang))
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    got = {row.doc_id: row for row in identify_languages(docs, fit_languages(docs.where("doc_id < 100"))).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, _, lang in rows)
    assert all(got[i].lang_pred == UNDETERMINED and got[i].rejected for i in (900, 901, 902))


def test_languages_are_learned_from_every_labelled_text(spark):
    # Made-up texts. Language aa is mostly written in one alphabet, and in a few texts, whichever their ids, in another one.
    chance = random.Random(6)
    prose = lambda letters: " ".join("".join(chance.choices(letters, k=6)) for _ in range(12))
    rows = [(i, prose("krstzvw"), "bb") for i in range(20)] + [(100 + i, prose("aeioulmn"), "aa") for i in range(3000)]
    rare = [(5000 + i, prose("\u0434\u0436\u0437\u0438\u043b"), "aa") for i in range(8)]
    docs = spark.createDataFrame(rows + rare, "doc_id long, text string, lang string")
    model = fit_languages(docs)
    grams = next(gram_counts(pa.array([text for _, text, _ in rare])))[1].any(axis=0) & ~next(gram_counts(pa.array([text for _, text, _ in rows[:256]])))[1].any(axis=0)
    own = np.array([lang == "aa" for lang in model.languages])
    assert (model.centroids[own].max(axis=0)[grams] > 0).all()
    again = fit_languages(docs.repartition(5, "text"))
    assert (again.centroids == model.centroids).all() and (again.limits == model.limits).all()


def test_long_texts_in_no_learned_language_are_rejected(spark):
    # Invented words: each learned language uses its own letters, the foreign texts all letters of their script.
    chance = random.Random(4)
    prose = lambda letters, words: " ".join("".join(chance.choices(letters, k=chance.randrange(2, 9))) for _ in range(words))
    learned = {"aa": "aeioulmn", "bb": "krstzüöß"}
    known = [(i, prose(learned[lang], 2 ** chance.randrange(2, 11)), lang) for i, lang in enumerate(["aa", "bb"] * 300)]
    scripts = ["abcdefghijklmnopqrstuvwxyz", [chr(c) for c in range(0x430, 0x450)], [chr(c) for c in range(0x627, 0x64B)],
               [chr(c) for c in range(0x4E00, 0x9FA0)]]
    foreign = [(1000 + i, prose(letters, 800), None) for i, letters in enumerate(scripts)]
    docs = spark.createDataFrame(known + foreign, "doc_id long, text string, lang string")
    gone = {row.doc_id for row in identify_languages(docs, fit_languages(docs.where("doc_id < 500"))).where("rejected").collect()}
    assert gone == {1000, 1001, 1002, 1003}


def test_personal_data(spark):
    # Addresses, numbers and card codes made up for the test; 4111111111111111 is the usual test card.
    odd = ["Write to a.b@c.de, or é x@y.z_w@v.uk", "from 1.2.3.4 and 1.2.3.999", "4111 1111-1111 1111 or 4111111111111112",
           "call +1 (555) 010-0000 now", None, "", "1" * 3000]
    found = {row.doc_id: [(s.kind, s.start, s.end) for s in row.spans if s.exact] for row in find_personal_data(_docs(spark, odd)).collect()}
    assert found == {0: [("email", 9, 17), ("email", 24, 29), ("email", 29, 36)], 1: [("ip", 5, 12)], 2: [("card", 0, 19)],
                     3: [("phone", 5, 22)], 4: [], 5: [], 6: []}
    docs = _docs(spark, odd)
    clean = redact_personal_data(docs)
    assert clean.columns == docs.columns
    assert clean.where(F.col("doc_id") == 1).first().text == "from [ip] and 1.2.3.999"
    assert clean.where("text is null").count() == 1


def test_local_numbers_and_prefixed_keys(spark):
    # All numbers, keys and sentences are made up for the test; the IBAN is the usual example.
    chance = random.Random(6)
    code = lambda n: "".join(chance.choices("0123456789abcdefXYZ", k=n))
    common = [text for i in range(200) for text in (f'token = "7{code(30)}"', f"pages {chance.randrange(100, 900)}-{chance.randrange(10, 99)}-{chance.randrange(1000, 9999)} of the index")]
    wanted = {"call me at 555-123-4567 now": "555-123-4567", "Phone: (555) 123-4567": "(555) 123-4567", "her SSN is 123-45-6789.": "123-45-6789",
              "pay to DE89370400440532013000": "DE89370400440532013000", "IBAN DE89 3704 0044 0532 0130 00, thanks": "DE89 3704 0044 0532 0130 00",
              f'token = "ghp_16C7{"e42F" * 8}"': f'ghp_16C7{"e42F" * 8}', f'key: "sk_live_4eC3{"9HqL" * 5}"': f'sk_live_4eC3{"9HqL" * 5}'}
    plain = ["order 555-123-4567-99 came", "version 2024-01-05-rc1", "pages 123-45-6789 of the index"]
    texts = common + list(wanted) + plain
    clean = [row.text for row in redact_personal_data(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert clean[400:] == [text.replace(span, "[code]") for text, span in wanted.items()] + plain


def test_redaction_does_not_shuffle_texts(spark):
    # Made-up addresses, each naming its own row.
    texts = [f"{'é' * (i % 5)} n{i}@example.org, 10.0.0.{i} and n{i}@example.net" if i % 3 else "nothing" for i in range(200)]
    clean = redact_personal_data(_docs(spark, texts).repartition(5))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert {row.doc_id: row.text for row in clean.collect()} == {
        i: f"{'é' * (i % 5)} [email], [ip] and [email]" if i % 3 else "nothing" for i in range(200)}


def test_secrets_in_a_small_table(spark):
    # Made-up secrets; where every code is one, there is nothing to tell them from.
    texts = [f'token = "7a{i}b4e9d0c1f2a3b4"' for i in range(3)]
    assert {row.text for row in redact_personal_data(_docs(spark, texts)).collect()} == {'token = "[code]"'}


def test_empty_tables(spark):
    none, path = _docs(spark, []), os.environ["TOKENIZER_DIR"]
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (remove_repeated_passages(none), near_duplicate_classes(none), find_benchmark_overlap(none, items), find_personal_data(none),
                   score_texts(none, fit_word_model(none)), encode_documents(none, f"{path}/byte_bpe_50k.tiktoken"),
                   read_documents(write_token_files(none, f"{path}/byte_bpe_50k.json", 2))):
        assert result.count() == 0
