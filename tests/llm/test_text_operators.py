"""Corpus operators against plain Python on small invented texts, odd rows included."""

import re
import zlib

import numpy as np
import pyarrow as pa

from unifold.llm import language, mixing, near_duplicates, packing, personal_data, quality, shared_passages, token_files
from unifold.llm.tagger import Tagger
from unifold.llm.tokens import TextEncoder, default_tokenizer

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, size long"


def prose(seed, n, vocabulary=400):
    random = np.random.default_rng(seed)
    spelled = str.maketrans("0123456789", "abcdefghij")
    return " ".join(f"w{k}".translate(spelled) + "." * (j % 9 == 8) for j, k in enumerate(random.integers(0, vocabulary, n)))


BODY = prose(1, 120)
# made-up texts: null, empty, blank, one word, repeats, near-copies, repeated lines, odd spaces
TEXTS = [None, "", " \n\t ", "one", BODY, BODY, BODY.upper(), BODY.replace("wh", "vh", 1), "same line here\n" * 30, "a  b \n\n c\r d", prose(2, 3000), "### " * 40]


def documents(spark, texts=TEXTS):
    rows = [(k, text, "en" if k % 2 else None, f"s{k % 3}" if k % 4 else None, "own", k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_measures(spark):
    found = {r.doc_id: r for r in quality.judged(documents(spark)).collect()}
    for k, text in enumerate(TEXTS):
        words = WORDS.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)} if len(words) < 500 else set()
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert found[4].kept and not found[11].kept


def test_quality_order_changes_nothing_and_columns_stay(spark):
    docs = documents(spark)
    rules = quality.BASE_RULES + quality.FURTHER_RULES
    column = pa.array(TEXTS)
    assert (quality.passing(column, rules) == quality.passing(column, rules[::-1])).all()
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == set(np.flatnonzero(quality.passing(column, rules)).tolist())
    assert quality.keep_good(docs.limit(0)).isEmpty()


def test_near_duplicates_match_all_pairs(spark):
    texts = TEXTS + [prose(9, 60)] + [prose(9, 60) + f" tail{k}" for k in range(12)]
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[i : i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set()))
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.limit(1).selectExpr("cast(null as long) doc_id", "'x y' text", "lang", "source", "kept", "size"))
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, words=2).collect()}
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), label[k]) for k in range(len(texts))}
    assert len(near_duplicates.keep_one_of_each_group(docs, 2).collect()) == 1 + len(set(label))


def test_near_duplicates_with_repeated_ids_and_without_rows(spark):
    docs = documents(spark)
    other = docs.where("doc_id = 4").selectExpr("doc_id", "cast(null as string) text", "lang", "source", "kept", "size")
    found = near_duplicates.near_duplicate_groups(docs.unionByName(docs).unionByName(other)).collect()
    assert len(found) == 2 * len(TEXTS) + 1
    assert {r.component_id for r in found if r.doc_id in (4, 5, 6, 7)} == {4}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).isEmpty()


def test_texts_that_share_an_id_are_judged_apart(spark):
    # made-up texts: id 5 has an own text and a copy of the text of id 2, id 9 copies the own one
    first, second = prose(40, 80), prose(41, 80)
    rows = [(2, first), (5, first + " end"), (5, second), (9, second), (7, None), (7, prose(42, 50))]
    for swapped in (False, True):
        if swapped:
            rows = [(doc, {first: second, first + " end": second, second: first}.get(text, text)) for doc, text in rows]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = sorted((r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect())
        assert found == [(2, 2), (5, 2), (5, 5), (7, 7), (7, 7), (9, 5)]
        kept = near_duplicates.keep_one_of_each_group(docs)
        assert kept.schema == docs.schema and kept.count() == 4


def test_leftover_classes_are_compared_within_a_band():
    from unifold.llm import shingles

    base = np.sort(np.random.default_rng(0).integers(0, 2**63, 100).astype(np.uint64))
    sets = [base, np.append(base, np.uint64(2**63))]
    least = shingles.minima(sets)
    bands, bits = shingles.band_hashes(least), shingles.low_bits(least)
    rows = [{"doc": k, "own": k, "n_shingles": len(s), "bands": b.tolist(), "bits": w.tolist(), "shingles": s.tobytes()} for k, (s, b, w) in enumerate(zip(sets, bands, bits))]
    block = pa.array(rows)
    shared = bands[0][bands[0] == bands[1]]
    assert near_duplicates._linked(int(shared[0]), block.slice(0, 1), block, 80) == [(0, 1)]
    assert near_duplicates._linked(int(shared[1]), block.slice(0, 1), block, 80) == []


def test_mix_meets_targets(spark):
    random = np.random.default_rng(3)
    rows = [(k, "w " * int(n), None, None if k % 2 else f"s{k % 5}", "own", k) for k, n in enumerate(random.integers(0, 60, 1500))]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mixed_copies(docs, ["doc_id", "source"]).collect()
    assert max(r.copies for r in found) <= 3 and len(found) == len(rows)
    total = sum(r.size for r in found)
    targets = {r.document.source: (r.target, r.source_size) for r in found}
    assert abs(sum(t for t, _ in targets.values()) - total) < 1e-6 * total
    for source, (target, size) in targets.items():
        taken = sum(r.copies * r.size for r in found if r.document.source == source)
        assert target <= 3 * size + 1e-6 and abs(taken - target) <= 0.05 * target
    mixed = mixing.mix_sources(docs)
    assert mixed.schema == docs.schema and mixed.count() == sum(r.copies for r in found)
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_small_sources_meet_the_targets_of_a_plain_resharing(spark):
    # made-up sources of 40 documents each, with a few long ones
    random = np.random.default_rng(12)
    rows = [(k, "w " * int(n), None, f"s{k % 8}", "own", k) for k, n in enumerate(random.lognormal(3.5, 1.0, 320))]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = {f"s{k}": sum(len(r[1]) // 2 for r in rows if r[3] == f"s{k}") for k in range(8)}
    weights = {source: k % 3 + 1 for k, source in enumerate(sorted(sizes))}
    targets, open_sources, left = {}, set(sizes), sum(sizes.values())
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if level * weights[s] > 3 * sizes[s]}
        for s in above or open_sources:
            targets[s] = 3 * sizes[s] if above else level * weights[s]
        left -= sum(targets[s] for s in above)
        open_sources = open_sources - above if above else set()
    taken = dict.fromkeys(sizes, 0)
    for r in mixing.mixed_copies(docs, ["source"]).collect():
        assert abs(r.target - targets[r.document.source]) < 1e-6 * r.target
        taken[r.document.source] += r.copies * r.size
    assert all(abs(taken[s] - targets[s]) <= 0.05 * targets[s] for s in sizes)


def test_words_are_encoded_as_in_their_text():
    encoder = TextEncoder(open(default_tokenizer(), encoding="utf-8").read())
    pieces = ["a", "Été", "the", "12", "²", ".", "#$", "\n", "\n\n", " ", "  ", "\t", "\r", "'s", "<|endoftext|>", "|", "漢", "\x85"]
    picked = np.random.default_rng(8).integers(0, len(pieces), (3000, 12))
    texts = ["".join(pieces[k] for k in row) for row in picked] + [None, ""]
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(texts))
        for text, start, end in zip(texts, bounds, bounds[1:]):
            assert ids[start:end].tolist() == encoder._tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_token_files_round_trip(spark, tmp_path):
    path = f"{tmp_path}/tokens"
    token_files.write_token_files(documents(spark), path, default_tokenizer(), shard_tokens=500)
    found = sorted(token_files.read_token_files(spark.read.parquet(path)).collect())
    encoder = TextEncoder(open(default_tokenizer(), encoding="utf-8").read())
    start = 0
    for r, text in zip(found, TEXTS, strict=True):
        ids = encoder._tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(5).integers(0, 300, 3000).astype(np.uint32)
    matrix = token_files.WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all()
    assert [matrix.token(k) for k in range(0, 3000, 97)] == ids[::97].tolist()
    for token in (0, 17, 299, 5000):
        assert matrix.places(token) == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, 100, 2500) == int((ids[100:2500] == token).sum())


def test_packing_is_gapless_and_close_to_the_bound(spark):
    pieces = packing.token_pieces(documents(spark), default_tokenizer(), capacity=64)
    placed = packing.packed(pieces, capacity=64).collect()
    sequences = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in placed) / 64 + 1


def test_packing_plan_uses_each_rank_once():
    random = np.random.default_rng(8)
    for _ in range(30):
        counts = {int(k): int(n) for k, n in zip(random.integers(1, 33, 12), random.integers(1, 40, 12))}
        used = {}
        places = sorted(packing.packing_plan(counts, 32))
        for share, after in zip(places, places[1:] + [None]):
            end = after.rank if after and after.length == share.length else counts[share.length]
            for k in range(end - share.rank):
                used.setdefault(share.sequence + k // share.each, []).append((share.offset + k % share.each * share.length, share.length))
        assert sum(map(len, used.values())) == sum(counts.values())
        for items in used.values():
            at = 0
            for offset, length in sorted(items):
                assert offset == at
                at += length
            assert at <= 32


def test_repeated_passages_stay_once(spark):
    passage = "The old mill stood by the river. Nobody had worked there for years. Its wheel turned only when the snow melted. Children were told to keep away from it after dark."
    # made-up texts around one shared passage
    texts = [f"Alpha begins. {passage} Alpha ends here.", None, f"Quite another start\n{passage}\nand another end.", "Nothing is shared in this one."]
    found = {r.doc_id: r.text for r in shared_passages.remove_repeated_passages(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: None, 2: "Quite another start\nand another end.", 3: texts[3]}


def test_passages_inside_long_sentences_are_found_at_any_offset(spark):
    # made-up words without any sentence end
    passage = prose(20, 80, 5000).replace(".", "")
    texts = [f"{prose(21, 30, 5000)} {passage}".replace(".", "")]
    texts += [f"{prose(30 + k, 30 + k, 5000)} {passage} {prose(50 + k, 25, 5000)}".replace(".", "") for k in range(10)]
    found = {r.doc_id: r.text.split() for r in shared_passages.remove_repeated_passages(documents(spark, texts)).collect()}
    assert found[0] == texts[0].split()
    for k in range(1, 11):
        own = texts[k].split()
        assert found[k][: 29 + k] == own[: 29 + k] and found[k][-25:] == own[-25:]
        assert len(own) - len(found[k]) >= 80 - 2 * 18


def test_passages_of_texts_that_share_an_id(spark):
    # made-up texts: two under one id, the longer one with a passage of another document
    passage = prose(60, 60, 5000) + "."
    texts = [(1, f"{passage} Alpha."), (4, "Short."), (4, f"{prose(61, 90, 5000)}.\n{passage}\n{prose(62, 40, 5000)}"), (4, "Short."), (None, passage)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = [(r.doc_id, r.text) for r in shared_passages.remove_repeated_passages(docs).collect()]
    rest = f"{prose(61, 90, 5000)}.\n{prose(62, 40, 5000)}"
    assert sorted(found, key=str) == sorted([texts[0], texts[1], (4, rest), texts[3], texts[4]], key=str)
    assert shared_passages.remove_repeated_passages(docs.limit(0)).isEmpty()


def test_languages_are_learned(spark):
    # made-up words of two invented languages
    rows = [(k, " ".join(np.random.default_rng(k).choice(["tho", "wha", "ing"] if k % 2 else ["zei", "ung", "sch"], 30)), "aa" if k % 2 else "bb") for k in range(80)]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 34", None)], "doc_id long, text string, lang string")
    model = language.learned_languages(docs.where("doc_id < 60"))
    found = {r.doc_id: r for r in language.with_language(docs, model).collect()}
    assert all(found[k].lang_pred == ("aa" if k % 2 else "bb") for k in range(60, 80))
    assert found[90].lang_pred == found[91].lang_pred == "und"
    assert (model.weights == 0).mean() > 0.9
    nothing = language.learned_languages(docs.limit(0))
    assert {r.lang_pred for r in language.with_language(docs, nothing).collect()} == {"und"}


def test_rare_languages_are_learned_from_a_sample(spark):
    # made-up words of three invented languages, the third one rare, and many copies of one text
    words = {"aa": ["tho", "wha", "ing"], "bb": ["zei", "ung", "sch"], "cc": ["okk", "yly", "vuv"]}
    text = lambda lang, k: " ".join(np.random.default_rng(k).choice(words[lang], 30))
    rows = [(text(lang, k), lang) for k in range(1500) for lang in ("aa", "bb")] + [(text("cc", k), "cc") for k in range(8)] + [(text("aa", 1), "aa")] * 1000
    labelled = spark.createDataFrame(rows, "text string, lang string")
    chosen = language.sampled_texts(labelled, 90).collect()
    assert len({r.text for r in chosen}) == len(chosen) <= 90 and sum(r.lang == "cc" for r in chosen) == 8
    model = language.learned_languages(labelled, sample=90)
    assert [model.predict(text(lang, 5000))[0] for lang in words] == list(words)


def test_tagger_slopes_match_differences():
    tagger = Tagger(("a", "b"), hidden=3)
    random = np.random.default_rng(0)
    windows, labels = random.integers(0, 130, (2, 6)), random.integers(0, 5, (2, 6))
    _, slopes = tagger.gradients(windows, labels)
    for name, weights in tagger.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        value, losses = weights[at], []
        for change in (1e-5, -1e-5):
            weights[at] = value + change
            losses.append(tagger.gradients(windows, labels)[0])
        weights[at] = value
        assert abs((losses[0] - losses[1]) / 2e-5 - slopes[name][at]) < 1e-6


def test_personal_data_is_found_and_masked(spark):
    # made-up contact details and numbers
    texts = ["write to ann@example.org or call +1 (212) 555-0199 now", "card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.25", None, "in 1999 we had 12.5 of 300", "ring 1 (743) 555-3824, please"]
    found = {r.doc_id: r for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert found[0].spans == "email:9:24,phone:33:50"
    assert (found[1].n_ip, found[1].n_card, found[3].spans, found[2].spans) == (1, 1, "", "")
    clean = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents(spark, texts)).collect()}
    assert clean[0] == "write to [email] or call [phone] now" and clean[2] is None and clean[3] == texts[3]


def test_spans_across_window_edges_are_read_whole():
    class Sees:
        """Marks what a window shows of an address."""

        def spans(self, windows):
            return [[("email", m.start(), m.end(), 1.0) for m in re.finditer(r"[a-z]* @ ?[a-z.]*", "".join(map(chr, w)))] for w in windows]

    # made-up addresses: one ends after its window, one starts before it, one is longer than any first window
    for address in ("annamaria @ stadtkrankenhaus.example.org", f"{'anna' * 12} @ example.org", f"{'anna' * 15} @ {'haus' * 15}.example.org"):
        text = f"{'SOME WORDS ' * 4}7 {address} AND MORE {'WORDS ' * 90}"
        ((kind, start, end),) = personal_data.added_spans([text], [[]], Sees())[0]
        assert (kind, text[start:end]) == ("email", address)


def test_address_with_spaces_is_masked_after_long_text(spark):
    # made-up address
    texts = ["we met them by the old river road and wrote to anna1990 @ stadtkrankenhaus.example.org today", "a photo @ example.org"]
    clean = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents(spark, texts)).collect()}
    assert clean == {0: "we met them by the old river road and wrote to [email] today", 1: texts[1]}


def test_tagger_learns_from_all_parts_of_long_texts(monkeypatch):
    seen = []
    monkeypatch.setattr(Tagger, "train", lambda self, windows, labels: seen.append((windows, labels)))
    # made-up text: many numbers, and addresses only near its end
    personal_data.trained_tagger([("7" + " word" * 12) * 40 + (" ann@example.org" + " word" * 12) * 40], made_up=0)
    ((windows, labels),) = seen
    assert len(windows) == personal_data.TRAINING and 0 < (labels == 1).any(1).sum() < len(windows)
