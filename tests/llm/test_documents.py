"""Operators on documents, against plain Python versions over small made-up corpora."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm import imatch, language_id, mixing, packing, secret_scan, sharding, shingle_join, token_files
from fleetlake.llm.components import components
from fleetlake.llm.token_ids import default_tokenizer_file, word_tokenizer
from tests.llm.corpus import SCHEMA, documents, row, sentence


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def ids(rows):
    """Each document's token ids, straight from the tokenizers library."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


OPERATORS = {
    "languages": lambda docs: language_id.identify(docs, language_id.learn(docs)),
    "packing": lambda docs: packing.pack(docs, default_tokenizer_file()),
    "secrets": secret_scan.scan,
    "redaction": lambda docs: secret_scan.redact(docs, secret_scan.scan(docs)),
    "shards": sharding.shard,
    "near duplicates": shingle_join.link,
    "mixing": mixing.mix,
    "fingerprints": imatch.compare_with_edits,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_null_rows_and_repeated_rows(spark, name):
    nothing = (1, *[None] * 11)
    twice = spark.createDataFrame([nothing, nothing, row(2, "one two"), row(2, "one two")], SCHEMA)
    found = OPERATORS[name](twice)
    expected = {"secrets": 0}.get(name, 4)
    assert found.count() >= expected


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [row(i, sentence(rng, lang, 25), lang) for i, lang in enumerate(["en", "de"] * 100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    dictionaries = language_id.learn(docs.where("doc_id < 100"))
    assert set(dictionaries) == {"en", "de"}
    found = {r.doc_id: r for r in language_id.identify(docs.where("doc_id >= 100"), dictionaries).collect()}
    right = sum(found[r[0]].lang_pred == r[2] for r in rows[100:])
    assert right >= 98
    assert all(0 <= r.score <= 1 for r in found.values())


def test_texts_without_letters_are_undetermined(docs):
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.learn(docs)).collect()}
    for doc_id in (1000, 1001, 1002, 1003):
        assert (found[doc_id].lang_pred, found[doc_id].accepted) == ("und", False)
    assert found[1007].accepted


def test_packed_sequences_hold_every_token_once(docs, rows, ids):
    pieces = packing.pack(docs, default_tokenizer_file(), length=256).collect()
    pieces.sort(key=lambda p: (p.sequence_id, p.offset))
    at, parts = 0, {}
    for p in pieces:
        assert p.sequence_id * 256 + p.offset == at and p.offset + p.length <= p.padded_length
        at += p.length
        parts.setdefault(p.doc_id, []).append((p.start, p.ids))
    for r in rows:
        whole = b"".join(part for _, part in sorted(parts[r[0]]))
        assert whole == np.array([*ids[r[0]], 1], "<u4").tobytes()


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_moves_to_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = packing.hilbert_key(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_token_files_give_back_every_document(spark, docs, rows, ids, tmp_path):
    token_files.write(docs, str(tmp_path / "tokens"), default_tokenizer_file())
    start = 0
    for r in token_files.read(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        expected = np.array([*ids[r.doc_id], 0], "<u4")
        assert (r.start, r.n_tokens, r.ids) == (start, len(expected), expected.tobytes())
        start += len(expected)
    assert start == sum(len(i) + 1 for i in ids.values())


def test_damaged_token_block_is_noticed(spark, docs, tmp_path):
    token_files.write(docs.limit(5), str(tmp_path / "tokens"), default_tokenizer_file())
    files = spark.read.parquet(str(tmp_path / "tokens"))
    files.withColumn("checksums", F.transform("checksums", lambda c: c + 1)).write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(Exception, match="checksum"):
        token_files.read(spark, str(tmp_path / "damaged")).collect()


def test_range_coder_round_trip():
    rng = np.random.default_rng(2)
    blocks = [rng.integers(0, token_files.ID_LIMIT, n) for n in (1, 2, 700, 4096)]
    blocks += [np.zeros(900, int), np.arange(1500) % 5, np.full(40, token_files.ID_LIMIT - 1)]
    coded = token_files.encode_blocks(blocks)
    for block, found in zip(blocks, token_files.decode_blocks(coded, [len(b) for b in blocks]), strict=True):
        assert (block == found).all()
    assert len(coded[4]) < 100  # repetition costs next to nothing


@pytest.mark.parametrize("text", ["a   b", "a \n \n b", " x", "x ", "  ", "a\n  b", "it's 's x's.", " '", "don't. 'll", "12. 3,4", "\t a\t b", "a. \n", "x.'s y!'t", "a  b", "<|endoftext|> x", "a <|endoftext|>, b<|endoftext|>c <|endoftext"])
def test_words_encode_like_whole_texts(text):
    expected = np.array(Tokenizer.from_file(default_tokenizer_file()).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert word_tokenizer(default_tokenizer_file()).encode([text, "x " + text])[0] == expected


def shingles(text, words=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)} if len(found) >= words else ({tuple(found)} if found else set())


@pytest.mark.parametrize("block", [shingle_join.BLOCK, 4])
def test_near_duplicates_equal_all_pairs(docs, rows, block, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    sets = {r[0]: shingles(r[1]) for r in rows}
    leader, links = {i: i for i in sets}, Counter()
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            links.update((a, b))
            old, new = leader[b], leader[a]
            leader = {i: min(old, new) if c in (old, new) else c for i, c in leader.items()}
    found = {r.doc_id: r for r in shingle_join.link(docs).collect()}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == leader
    assert {i: r.links for i, r in found.items()} == {i: links[i] for i in sets}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.vertex: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_shards_are_balanced_and_keep_equal_texts_together(spark):
    rng = random.Random(9)
    texts = [sentence(rng, "en", rng.randint(1, 60)) for _ in range(1500)] + ["the same text"] * 200
    docs = spark.createDataFrame([row(i, t) for i, t in enumerate(texts)], SCHEMA)
    found = sharding.shard(docs, shards=4).collect()
    size, slots, homes = Counter(), {}, {}
    for r in found:
        assert r.size == len(texts[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        size[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert max(size.values()) <= 1.01 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_group_larger_than_a_shard_is_divided(spark):
    docs = spark.createDataFrame([row(i, "copy" if i % 3 else f"text {i}") for i in range(900)], SCHEMA)
    sizes = Counter(r.shard for r in sharding.shard(docs, shards=8).collect())
    assert len(sizes) == 8 and max(sizes.values()) <= 1.1 * min(sizes.values())


def test_mixing_serves_everything_and_flattens_sources(spark):
    rows = [row(i, "word " * 10, source="large" if i % 8 else "small") for i in range(4000)]
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA), max_passes=3.0).collect()
    served = Counter(r.source for r in found)
    assert {r.doc_id for r in found} == set(range(4000))
    assert served["large"] == 3500 and 1400 <= served["small"] <= 1500
    assert all(0 <= r.mix_place <= 1 for r in found)
    first_half = Counter(r.source for r in found if r.mix_place < 0.5)
    assert abs(first_half["small"] / served["small"] - 0.5) < 0.05


def test_mixing_reaches_an_entropy(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    x = mixing.exponent(shares, None, 1.4)
    weights = np.array([0.7, 0.2, 0.1]) ** x
    weights /= weights.sum()
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.4, abs=1e-3)


def test_fingerprints_and_edited_texts(docs, rows):
    found = {r.doc_id: r for r in imatch.compare_with_edits(docs).collect()}
    ordered = sorted(rows, key=lambda r: r[0])
    prints = {}
    for r, after in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, following, got = r[1] or "", after[1] or "", found[r[0]]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (got.n_chars, got.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, got.fingerprint) == got.fingerprint
        assert 0 <= got.near_edited <= 1 and 0 <= got.near_next <= 1


def test_every_lexicon_term_counts_in_the_fingerprint(spark):
    words = [f"term{i}" for i in range(60)]
    texts = [" ".join(words), *(" ".join(w for w in words if w != left_out) for left_out in words), *words]
    docs = spark.createDataFrame([row(i, t) for i, t in enumerate(texts)], SCHEMA)
    band = [r.term for r in docs.where("doc_id = 0").select(F.explode(imatch.terms(F.col("text"))).alias("term")).collect()]
    found = {r.doc_id: r.own for r in imatch.sign(docs, "text", "own", band).collect()}
    assert all(found[i] != found[0] for i in range(1, 61))
    assert all(len(found[i]) == len(found[0]) and any(h is not None for h in found[i]) for i in range(61, 121))


def secret_row(rng, i):
    """A made-up credential or look-alike in running text."""
    words = sentence(rng, "en", 12)
    if i % 3 == 0:
        return f'{words} token = "{rng.getrandbits(160):040x}" {words}'
    if i % 3 == 1:
        return f"{words} {rng.randrange(10**15, 10**16)} {words}"
    return f"{words} {''.join(rng.choice(['garden', 'letter', 'winter']) for _ in range(4))} {words}"


def test_secrets_are_told_from_look_alikes(spark):
    rng = random.Random(1)
    texts = [secret_row(rng, i) for i in range(300)]
    bare = f"{sentence(rng, 'en', 8)} {rng.getrandbits(160):040x} end"  # a secret without its name
    docs = spark.createDataFrame([row(i, t) for i, t in enumerate([*texts, bare])], SCHEMA)
    words = secret_scan.dictionary(docs)
    labelled = secret_scan.findings(docs.where("doc_id < 150"), words).withColumn("label", (F.col("key") % 3 == 0).cast("double"))
    found = secret_scan.scan(docs, labelled)
    verdicts = {r.doc_id: r.secret for r in found.collect()}
    assert all(verdicts[i] == (i % 3 == 0) for i in range(300))
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, found).collect()}
    assert len(clean) == 301
    for i, text in enumerate(texts):
        assert clean[i] == (re.sub("[0-9a-f]{40}", secret_scan.REDACTED, text) if i % 3 == 0 else text)


@pytest.mark.parametrize("named", [True, False])
def test_secrets_are_found_without_names_or_labels(spark, named):
    rng = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    signs = letters + letters.lower() + "0123456789"
    texts = [secret_row(rng, i) for i in range(300) if named or i % 3]
    # Made-up keys in the forms of real ones, in running text.
    bare = [f"{rng.getrandbits(160):040x}" for _ in range(20)]
    bare += ["ghp_" + "".join(rng.choices(signs, k=36)) for _ in range(20)]
    bare += ["AKIA" + "".join(rng.choices(letters + "234567", k=16)) for _ in range(20)]
    harmless = ["winter-garden-letter-2024", "/river/stone/2024/05/morning", "1234567890123456"]
    rows = [*texts, *(f"{sentence(rng, 'en', 8)} {value} end" for value in [*bare, *harmless])]
    found = secret_scan.scan(spark.createDataFrame([row(i, t) for i, t in enumerate(rows)], SCHEMA)).collect()
    secrets = {r.value for r in found if r.secret}
    assert sum(value in secrets for value in bare) >= 58
    assert not secrets & set(harmless)


def test_short_passwords_are_found_and_redacted(spark):
    rng = random.Random(6)
    # Made-up passwords, each with the text around it.
    given = [
        ('password = "{}" and', "Winter2024!"), ("pwd: {} and", "Tr0ub4dor&3"), ("the password={}, and", "x9$k"), ("passwd='{}'", "a\\E7(b"),
        ('{{"user":"bob","password":"{}","n":1}}', "S3cr.t!"), ("api_key:  {}.", "k4-k5?k6"),
    ]
    texts = [f"{sentence(rng, 'en', 8)} {around.format(value)} river 9" for around, value in given]
    again = "password: Winter2024! river, then Winter2024! again"
    rows = [*texts, again, *(secret_row(rng, i) for i in range(300)), "the author: river and the token of winter: 9"]
    docs = spark.createDataFrame([row(i, t) for i, t in enumerate(rows)], SCHEMA)
    found = secret_scan.scan(docs)
    assert {(i, value) for i, (_, value) in enumerate(given)} <= {(r.doc_id, r.value) for r in found.where("secret").collect()}
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, found).collect()}
    for i, (_, value) in enumerate(given):
        assert clean[i] == texts[i].replace(value, secret_scan.REDACTED)
    assert clean[len(given)] == again.replace("Winter2024!", secret_scan.REDACTED)
    assert clean[len(rows) - 1] == rows[-1]


def test_sets_that_meet_in_an_earlier_group_are_fetched_for_that_group_alone(spark):
    groups = {1: (1, 2, 3), 2: (2, 3), 3: (3, 4)}
    possible = spark.createDataFrame([(g, "0-0", 0, s) for g, sets in groups.items() for s in sets], "leader long, part string, own int, set long")
    wanted = spark.createDataFrame([(s, [g for g in groups if s in groups[g]]) for s in (1, 2, 3, 4)], "set long, leaders array<long>")
    kept = shingle_join.first_meetings(possible, wanted)
    assert sorted((r.leader, r.set) for r in kept.collect()) == [(1, 1), (1, 2), (1, 3), (3, 3), (3, 4)]


def test_passages_that_a_few_documents_share_route_none_of_them(spark):
    """Half of each text is shared by twelve documents: too little to link them, so comparing them would be for nothing."""
    words = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    docs = spark.createDataFrame([(i, f"{words(f'own{i}', 30)} {words(f'shared{i // 12}', 30)}") for i in range(7_200)], "doc_id long, text string")
    routing = shingle_join.describe(docs, "doc_id", "text", words=5, percent=75).select(F.explode("first").alias("shingle"))
    assert routing.count() == 7_200 * 15
    assert routing.groupBy("shingle").count().where("count > 1").isEmpty()
