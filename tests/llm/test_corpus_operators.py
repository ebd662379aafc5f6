"""The corpus operators against brute force, on texts made up for these tests."""

import gc
import itertools
import math
import pickle
import random
import re
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import (
    abuse_grammar,
    benchmark_overlap,
    byte_pairs,
    context_mixing,
    language_mixture,
    main_text,
    near_duplicates,
    paragraph_sketch,
    repeated_bytes,
    repeated_passages,
    shared_windows,
)
from quayside.llm.shared_windows import keyed_texts
from quayside.llm.words import blocks, split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n, stems=("ba", "ko", "ri", "tu", "se", "mo")):
    draw = random.Random(seed)
    return ["".join(draw.choices(stems, k=draw.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Originals, copies, near copies, a shared passage, and odd texts."""
    shared = " ".join(words(99, 60))
    found = {i: " ".join(words(i, 80 + 10 * i)) for i in range(8)}
    near = found[5].split()
    near[10:12] = ["changed", "words"]
    odd = {20: None, 21: "", 22: " \n\t ", 23: "word", 24: "a " * 90, 25: "ß∂ 漢字 \x0b é", 26: "x" * 5000}
    return found | {10: found[3], 11: " ".join(near), 12: f"{found[1]} {shared}", 13: f"{shared}\n{found[2][:200]}"} | odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "xx", "made-up", len(t or "")) for k, t in texts.items()], SCHEMA).repartition(3)


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def uncovered(units, length, repeated):
    covered = set()
    for i in range(len(units) - length + 1):
        if repeated(i):
            covered.update(range(i, i + length))
    return [u for i, u in enumerate(units) if i not in covered]


def test_repeated_passages_equal_brute_force(docs, texts):
    windows = Counter(tuple(t[i : i + 35]) for t in map(tokens, texts.values()) for i in range(len(t) - 34))
    got = {r["place"]: r["kept"].decode() for r in repeated_passages.remove_repeated_passages(docs).collect()}
    for key, text in texts.items():
        t = tokens(text)
        assert got[key] == " ".join(uncovered(t, 35, lambda i, t=t: windows[tuple(t[i : i + 35])] > 1)), key


def test_repeated_bytes_equal_brute_force(docs, texts):
    seen = set()
    got = {r["place"]: r["kept"] for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    for key in sorted(texts):
        t = (texts[key] or "").encode()
        later = []
        for i in range(len(t) - 99):
            later.append(t[i : i + 100] in seen)
            seen.add(t[i : i + 100])
        assert got[key] == bytes(uncovered(t, 100, later.__getitem__)), key


def test_near_duplicate_groups_equal_brute_force(docs, texts):
    sets = {k: {tuple(t[i : i + 4]) for i in range(max(1, len(t) - 3))} if (t := tokens(text.lower() if text else "")) else set() for k, text in texts.items()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(keyed_texts(docs, "doc_id", "text"), size=4).collect()
    assert {r["place"]: (r["component"], r["n_shingles"]) for r in found} == {k: (group[k], len(sets[k])) for k in sets}
    assert group[10] == 3 and group[11] == 5


def test_a_late_document_links_all_its_predecessors(spark):
    rows = []
    for i in range(12):
        text = words(200 + i, 121, [f"{a}{b}" for a in "bdfgklmnprst" for b in "aeiou"])
        rows += [(3 * i + k, " ".join(text[:n])) for k, n in enumerate((88, 121, 103))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(keyed_texts(documents, "doc_id", "text"), size=4).collect()
    assert {r["place"]: r["component"] for r in found} == {k: k - k % 3 for k, _ in rows}


def test_large_buckets_lose_no_likely_pair_between_groups():
    rng = np.random.default_rng(3)
    n = 2 * near_duplicates.BUCKET_BLOCK + 100
    signature = rng.integers(0, 256, (n, near_duplicates.SLOTS), np.uint8)
    twins = rng.permutation(n)[:200].reshape(100, 2)
    signature[twins[:, 0], :50] = signature[twins[:, 1], :50]
    columns = {"band": np.ones(n, np.int64), "digest": np.arange(n), "place": np.arange(n), "root": np.where(np.arange(n) % 3, -1, np.arange(n)), "n": np.full(n, 80)}
    binaries = [pa.array([s.tobytes() for s in signature], pa.binary()), pa.array([bytes(near_duplicates.PARITY_BITS // 8)] * n)]
    rows = pa.record_batch([*(pa.array(c) for c in columns.values()), *binaries], names=[*columns, "signature", "parity"])

    def pairs(which):
        return {(r["a"], r["b"]) for batch in near_duplicates._pairs(which, 80)(iter([rows])) for r in batch.to_pylist()}

    root = columns["root"]
    expected = {(max(a, b), min(a, b)) for a, b in twins.tolist() if root[a] != root[b]}
    assert pairs(near_duplicates.ALL) == expected
    between = pairs(near_duplicates.BETWEEN_GROUPS)
    assert between <= expected
    assert {frozenset(root[[a, b]].tolist()) for a, b in between} == {frozenset(root[[a, b]].tolist()) for a, b in expected}
    rows = rows.set_column(rows.schema.get_field_index("parity"), "parity", pa.array([b""] * n))
    assert {a for a, _ in pairs(near_duplicates.NEAREST)} == set(range(n))


def test_no_place_compares_a_whole_large_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TASK_ROWS", 40)
    root = {i: -1 if i < 150 else i - i % 3 for i in range(230)}
    nodes = spark.createDataFrame([(i, r, [7, 1000 + i // 2]) for i, r in root.items()], "digest long, root long, bands array<long>")
    for which in (near_duplicates.NEAREST, near_duplicates.ALL):
        rows, split = near_duplicates.deal_buckets(nodes, which)
        together = {}
        for row in rows.collect():
            together.setdefault(row["band"], set()).add(row["digest"])
        assert max(map(len, together.values())) <= 80
        assert split.count() == 230
        # In a small bucket all sets meet, unless they are of one group, whose sets have nothing left to compare.
        apart = [i for i in range(0, 230, 2) if which == near_duplicates.NEAREST or root[i] != root[i + 1]]
        assert apart and all({i, i + 1} <= together[1000 + i // 2] for i in apart)
    met = {(a, b) for x in together.values() for a in x for b in x}
    assert all((a, b) in met for a in root for b in root if root[a] != root[b])


def test_split_buckets_give_the_same_groups(spark, monkeypatch):
    text = words(300, 400)
    rows = [(i, " ".join([*text[: 5 * i], "changed", *text[5 * i :]])) for i in range(60)] + [(100, " ".join(words(301, 300)))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "TASK_ROWS", 16)
    found = near_duplicates.near_duplicate_groups(keyed_texts(documents, "doc_id", "text"), size=4).collect()
    assert {r["place"]: r["component"] for r in found} == {k: 0 if k < 100 else k for k, _ in rows}


def test_parity_bitmaps_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    common = rng.integers(0, 2**63, 3000).astype(np.uint64)
    for size in (0, 1, 40, 600, 3000):
        own = [np.unique(np.concatenate([common[:size], rng.integers(0, 2**63, extra).astype(np.uint64)])) for extra in (1, size // 9 + 1)]
        bits = near_duplicates.parities(np.concatenate(own), np.repeat([0, 1], [len(x) for x in own]), 2)
        apart = int(np.bitwise_count(bits[0] ^ bits[1]).sum())
        assert apart <= len(np.setxor1d(*own))
        assert apart >= 0.8 * len(np.setxor1d(*own)) or size > 600


def test_repeated_rows_and_null_keys_have_a_defined_result(spark):
    text = " ".join(words(1, 50))
    rows = spark.createDataFrame([(1, text), (1, text), (None, "alone"), (None, None)], "doc_id long, text string")
    kept = repeated_passages.remove_repeated_passages(rows).collect()
    assert sorted(r["kept"] for r in kept) == [b"", b"", b"", b"alone"]
    groups = near_duplicates.near_duplicate_groups(keyed_texts(rows, "doc_id", "text"))
    assert groups.count() == 4


def test_tokens_equal_the_published_encoder_and_decode(docs, texts):
    ranks = byte_pairs.read_ranks(byte_pairs.tokenizer_file())
    encoder = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, ranks, ["doc_id"]), ranks).collect()
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == encoder.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_encoder_of_a_job_is_given_up():
    ranks = byte_pairs.read_ranks(byte_pairs.tokenizer_file())
    sent = pickle.loads(pickle.dumps(byte_pairs.BytePairEncoder(ranks)))
    held = weakref.ref(sent)
    del sent
    gc.collect()
    assert held() is None


def test_encoder_with_a_full_memory(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 20)
    monkeypatch.setattr(byte_pairs, "MOST_MISSES", 70)
    ranks = byte_pairs.read_ranks(byte_pairs.tokenizer_file())
    encoder = byte_pairs.BytePairEncoder(ranks)
    published = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    for length in [*range(1, 60), 47, 48, 49, 500]:
        text = " ".join("".join(rng.choices("aeinrstüß", k=length)) for _ in range(4))
        assert encoder.encode(text).tolist() == published.encode_ordinary(text)
        assert len(encoder) <= 20


def test_encoding_tells_whether_the_ids_decode(spark):
    ranks = byte_pairs.read_ranks(byte_pairs.tokenizer_file())
    rows = spark.createDataFrame([(1, "Zwei Wörter 🙂"), (2, None), (3, "")], "doc_id long, text string")
    found = byte_pairs.encode_texts(rows, ranks, ["doc_id"], check=True).collect()
    assert [(r.doc_id, r.decodes, len(r.token_ids) > 0) for r in found] == [(1, True, True), (2, True, False), (3, True, False)]


def test_no_row_of_a_bucket_is_lost_when_its_texts_need_wide_offsets():
    # Made-up rows of one bucket, in several batches.
    batches = [pa.record_batch({"band": pa.array([7] * 3), "packed": pa.array([b"x" * 9] * 3, pa.binary())}) for _ in range(5)]
    parts = list(shared_windows.whole_buckets(iter(batches), "band", rows=4))
    assert [len(p) for p in parts] == [15] and parts[0].schema.field("packed").type == pa.large_binary()


def test_word_frequencies_and_mixed_scores(docs, texts):
    counts = Counter(t for text in texts.values() for t in [*tokens(text), None])
    total, distinct = sum(counts.values()), len(counts)
    for row in context_mixing.score_texts(docs, docs).collect():
        own = [*tokens(texts[row["doc_id"]]), None]
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), len(own), total)
        assert row["score"] < 0


def trained_bits():
    learner = context_mixing.Learner()
    hashes = np.concatenate([word_hashes(words(i, 400)) for i in range(30)])
    known, n = np.unique(hashes, return_counts=True)
    codes = np.where(n >= np.sort(n)[-100], np.arange(len(n)) % 256 + 1, 0)
    vocabulary = context_mixing.Vocabulary(known, n, codes, len(hashes), len(known), np.ones(256))
    for part in np.split(hashes, 30):
        learner.learn(vocabulary.look_up(part)[0], part, np.array([0, 150, 400]))
    return context_mixing.combine(learner.sums()), vocabulary, hashes


def test_probabilities_of_all_next_words_add_up_to_one():
    model, _, hashes = trained_bits()
    size = 1 << context_mixing.CODE_BITS
    codes, classes = np.arange(1, size + 1), np.arange(1 << context_mixing.CLASS_BITS, dtype=np.uint64) << np.uint64(64 - context_mixing.CLASS_BITS)
    last = [*((c, np.uint64(5)) for c in codes), *((0, c) for c in classes)]
    rows = len(last)
    own = np.array([[1, 0, c] for c, _ in last]).ravel()
    texts = np.array([[hashes[0], hashes[1], h] for _, h in last], np.uint64).ravel()
    found = model.log_likelihood(own, texts, np.arange(0, 3 * rows + 1, 3)).reshape(rows, 3)
    assert math.isclose(np.exp(found[:, 2]).sum(), 1, rel_tol=1e-4)
    assert len(np.unique(found[:, 0])) == len(np.unique(found[:, 1])) == 1


def scramble(x):
    return int(context_mixing.mix(np.array([x % 2**64], np.uint64))[0])


def test_bit_predictions_equal_a_plain_loop():
    model, vocabulary, hashes = trained_bits()
    text = hashes[:40]
    codes = vocabulary.look_up(text)[0]
    expected = []
    for i, (code, word) in enumerate(zip(codes.tolist(), text.tolist(), strict=True)):
        last, earlier = int(text[i - 1]) if i else 0, int(text[i - 2]) if i > 1 else 0
        contexts = [scramble(c + k) >> 32 for k, c in enumerate((0, last, scramble(last) + earlier, earlier))]
        second = (1, 8, code - 1) if code else (9, 8, word >> 56)
        total = 0.0
        for top, width, value in ((0, 1, int(code == 0)), second):
            for step in range(width):
                node = ((value | 1 << width) >> (width - step)) + (top << 20)
                slots = [((c ^ (node * 0x9E3779B1 % 2**32)) * 0x85EBCA6B % 2**32) >> (32 - context_mixing.SLOT_BITS) for c in contexts]
                gate = (top + step) * 16 + int(model.seen[0][slots[1]]) * 4 + int(model.seen[1][slots[2]])
                logit = sum(float(model.odds[k][slot] * model.weights[k][gate]) for k, slot in enumerate(slots))
                place = min(max((logit + 6) * 2, 0), 23.99)
                table = model.refined[top + step]
                refined = (logit + table[int(place)] + (place - int(place)) * (table[int(place) + 1] - table[int(place)])) / 2
                bit = value >> (width - 1 - step) & 1
                total -= math.log(1 + math.exp(-refined if bit else refined))
        expected.append(total)
    np.testing.assert_allclose(model.log_likelihood(codes, text, np.array([0, 40])), expected, rtol=1e-3)


def test_languages_are_told_apart_and_mixtures_follow_the_larger_part(spark):
    kinds = {"aa": ("ba", "ko", "ri"), "bb": ("zu", "pel", "xin")}
    labelled = spark.createDataFrame([(" ".join(words(i, 60, kinds[k])), k) for i in range(12) for k in kinds] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language_mixture.learn_languages(labelled)
    mixed = " ".join(words(50, 60, kinds["bb"]) + words(51, 20, kinds["aa"]))
    rows = spark.createDataFrame([(1, " ".join(words(40, 30, kinds["aa"]))), (2, mixed), (3, None), (4, "12 34!")], "id int, text string")
    found = [r["lang_pred"] for r in language_mixture.identify_languages(rows, model, ["id"]).orderBy("id").collect()]
    assert found == ["aa", "bb", "und", "und"]


def test_languages_beyond_one_block_are_told_apart():
    draw = np.random.default_rng(5)
    model = draw.dirichlet(np.full(300, 0.05), 45)
    counts = np.stack([draw.multinomial(400, row) for row in model]).astype(np.float32)
    share = language_mixture.mixture(counts, model.astype(np.float32), at_once=10)
    assert share.argmax(axis=1).tolist() == list(range(45))
    np.testing.assert_allclose(share.sum(axis=1), 1, rtol=1e-3)


def test_clauses_are_read_with_their_surroundings():
    lexicon = abuse_grammar.Lexicon(abuse_grammar.INSULTS)
    kinds = abuse_grammar.clause_kinds("You are an idiot. This is not stupid! He said scum. I will hurt you. Kill the lights.", lexicon)
    assert kinds == ["insult+aimed", "insult+negated", "insult+aimed+reported", "threat+aimed"]


def test_single_mild_and_excused_clauses_never_make_a_text_toxic():
    lexicon = abuse_grammar.Lexicon(abuse_grammar.INSULTS)
    for base in (-6.0, -2.0):
        for weights in ({}, {"insult": 7.0, "insult+negated": 7.0, "insult+aimed": 7.0}):
            model = abuse_grammar.ToxicityModel(lexicon, weights, base)
            assert model.score("The stupid lamp broke again.") < 0.3
            assert model.score("This is not stupid. " * 2000) < 0.3
            assert model.score("You are an idiot.") >= 0.3
            assert model.score("I will kill you.") >= 0.3
            assert model.score(None) == model.score("") < 0.3


def test_toxicity_is_learned_from_labels(spark):
    rows = [(i, " ".join([*words(i, 20), *(["grumfle", "snorkish"] if i % 4 == 0 else []), *words(i + 500, 20)]), int(i % 4 == 0)) for i in range(160)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = abuse_grammar.learn_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), ["doc_id"])
    scored = {r["doc_id"]: r["score"] for r in abuse_grammar.score_toxicity(table, model, ["doc_id"]).collect()}
    assert all((scored[i] >= 0.3) == bool(label) for i, _, label in rows)


def test_fingerprints_recover_the_differing_paragraphs(spark):
    lines = [f"Paragraph number {i} of a made-up text." for i in range(40)]
    rows = spark.createDataFrame(
        [(1, "\n".join(lines), "\n".join([*lines[:38], "new", "more"])), (2, "\n".join(lines), "other\ntext"), (3, None, ""), (4, "\n".join(lines), "\n".join(lines[20:]))],
        "id int, a string, b string",
    )
    found = {r["id"]: r for r in paragraph_sketch.compare_fingerprints(rows, "a", {"b": "b"}).collect()}
    assert [round(found[i]["near_b"], 3) for i in (1, 2, 3, 4)] == [round(38 / 42, 3), 0.0, 1.0, 0.5]
    assert found[1]["fingerprint"] == found[2]["fingerprint"] != found[1]["b_fingerprint"]


def test_the_next_text_follows_across_groups(spark):
    rows = spark.createDataFrame([(i * i, str(i)) for i in range(50)], "doc_id long, text string")
    found = {r["text"]: r["next_text"] for r in paragraph_sketch.with_next(rows, "doc_id", "text", rows_per_group=7).collect()}
    assert found == {str(i): str((i - 1) % 50) for i in range(50)}


def test_benchmark_passages_are_found_despite_replaced_words(spark, texts):
    passage = words(7, 30)
    changed = [w if i % 9 else "replaced" for i, w in enumerate(passage)]
    rows = [(1, " ".join([*words(1, 40), *changed, *words(2, 40)])), (2, " ".join(words(3, 90))), (3, None), (4, " ".join(passage[:9]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(passage)), (6, None)], "item_id long, text string")
    found = {r["carried"]["doc_id"]: [o["item_id"] for o in r["overlaps"]] for r in benchmark_overlap.find_overlaps(docs, items).collect()}
    assert found == {1: [5], 2: [], 3: [], 4: []}


def overlaps_by_brute_force(document, item):
    """Shifts at which some window of the item has enough equal words."""
    width, found = min(benchmark_overlap.LEAST_WORDS, len(item)), set()
    for shift in range(-len(item) + width, len(document) - width + 1):
        equal = [0 <= shift + i < len(document) and document[shift + i] == w for i, w in enumerate(item)]
        inside = [i for i in range(len(item)) if 0 <= shift + i < len(document)]
        if any(sum(equal[i : i + width]) * 100 >= benchmark_overlap.PERCENT * width for i in inside if i + width - 1 in inside):
            found.add(shift)
    return found


def test_short_items_are_found_wherever_words_are_replaced():
    for n in range(1, benchmark_overlap.LEAST_WORDS):
        item = [f"w{i}" for i in range(n)]
        index = benchmark_overlap.SeedIndex.build([7], [" ".join(item)])
        for replaced in itertools.combinations(range(n), n - math.ceil(n * benchmark_overlap.PERCENT / 100)):
            document = ["before", *("other" if i in replaced else w for i, w in enumerate(item)), "after"]
            hashes = word_hashes(document)
            assert {shift for at, shift in index.hits(hashes).tolist() if index.overlap(hashes, at, shift)} == overlaps_by_brute_force(document, item) == {1}


def test_repeated_words_are_compared_once_per_alignment():
    for period in (1, 2, 5):
        document, item = [f"w{i % period}" for i in range(60)], [f"w{i % period}" for i in range(31)]
        index = benchmark_overlap.SeedIndex.build([1], [" ".join(item)])
        hashes = word_hashes(document)
        assert {shift for at, shift in index.hits(hashes).tolist() if index.overlap(hashes, at, shift)} == overlaps_by_brute_force(document, item)
    many = word_hashes(["again"] * 200_000)
    known = benchmark_overlap.SeedIndex.build([1], ["again " * 20_000]).seeds[0]
    seeds = benchmark_overlap._seeds(many, known.mask, known.number)
    assert len(known.matches(seeds, np.arange(len(seeds)))[0]) < 220_000


def word_hashes(found):
    ((_, _, data, offsets),) = blocks(pa.array([" ".join(found)]), 1 << 30)
    return split_words(data, offsets, lower=True).hashes


def test_main_text_leaves_page_furniture_out():
    body = "A long enough sentence about harbours &amp; ships, <b>with</b> markup."
    page = f"<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>Accept</div><div id=content><h2>Head</h2><p>{body}<p>{body}</div><div class=comments><p>{body}</div><footer>F</footer>"
    plain = "A long enough sentence about harbours & ships, with markup."
    assert main_text.main_text(page) == f"Head {plain} {plain}"
    assert main_text.main_text("") == "" and main_text.main_text("<p>") == ""


def test_elements_around_the_article_are_never_furniture():
    text = "A long enough sentence about harbours and ships, without markup."
    article = f"<article><h2 id=related-work>Related work</h2><p>{text}</p><section id=search-methods><p>{text}</p></section></article>"
    plain = f"Related work {text} {text}"
    for around in ("div class='content-sidebar-wrap'", "div class='site no-sidebar'", "form action=/", "div class=sidebar", "div class='modal'"):
        tag = around.split()[0]
        for inner in (article, article.replace("article>", "main>"), article.replace("article>", "div>")):
            page = f"<body><{around}><div class=menu>Menu of the site</div>{inner}<div id=comments class=comments-area><article><p>{text * 9}</p></article></div></{tag}></body>"
            assert main_text.main_text(page) == plain, page


def test_deeply_nested_pages_do_not_fail():
    page = "<html><body>" + '<div class="sidebar">' * 5000 + "<p>The only text of this page.</p>" + "</div>" * 5000 + "</body></html>"
    assert main_text.main_text(page) == "The only text of this page."


def test_pages_without_article_tags_keep_all_text_but_menus():
    long = [f"Paragraph {i} of the text tells a good deal about harbours, ships and the weather at sea." for i in range(20)]
    short = [f"Line {i} is short." for i in range(10)]
    menu = "<ul>" + "".join(f"<li><a href=/{i}>Entry {i}</a></li>" for i in range(8)) + "</ul>"

    def part(lines):
        return "<div>" + "".join(f"<p>{x}</p>" for x in lines) + "</div>"

    assert main_text.main_text(f"<body>{part(long[:10])}{part(long[10:])}</body>") == " ".join(long)
    assert main_text.main_text(f"<body>{part(long)}{part(short)}</body>") == " ".join(long + short)
    page = f"<body><div><div>{menu}</div><div><h1>Title</h1></div>{part(long)}<div>Copyright</div></div>{menu}</body>"
    assert main_text.main_text(page) == " ".join(["Title", *long])
    linked = "<h2><a href=#a>Linked heading</a></h2><p><a href=/b>Linked line</a></p>"
    assert main_text.main_text(f"<body><div>{menu}{linked}{part(long)[5:]}</body>") == " ".join(["Linked heading Linked line", *long])


def test_the_pipeline_keeps_clean_documents_and_passes_their_columns_on(spark, docs, texts, tmp_path):
    spark.createDataFrame([(1, " ".join(words(4, 40)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left, kept = docs.withColumn("carried", F.lit(1)), []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, left, str(tmp_path))
        assert out.columns == left.columns, name
        out.write.parquet(f"{tmp_path}/{number}")
        left = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append({r["doc_id"] for r in left.collect()})
    assert set(texts) - kept[0] == {20, 21, 22}
    assert kept[0] - kept[1] == {10, 11}
    assert kept[1] == kept[2] and kept[2] - kept[3] == {4}
    assert corpus_pipeline.tokenise(spark, left, str(tmp_path)).where("decodes").count() == len(kept[3])


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    ranks = byte_pairs.read_ranks(byte_pairs.tokenizer_file())
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        repeated_passages.remove_repeated_passages(none),
        near_duplicates.near_duplicate_groups(keyed_texts(none, "doc_id", "text")),
        byte_pairs.encode_texts(none, ranks, ["doc_id"]),
        language_mixture.identify_languages(none, language_mixture.learn_languages(none), ["doc_id"]),
        context_mixing.score_texts(none, none),
        abuse_grammar.score_toxicity(none, abuse_grammar.learn_toxicity(none, labels, ["doc_id"]), ["doc_id"]),
        paragraph_sketch.with_next(none, "doc_id", "text"),
        benchmark_overlap.find_overlaps(none, spark.createDataFrame([], "item_id long, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
