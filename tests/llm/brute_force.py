"""Brute-force reference implementations of the corpus reports, computed from (id, text) pairs."""

import hashlib
import math
import operator
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import sentencepiece
import xxhash
from tokenizers import Tokenizer

from waymesh.llm.chunks import resolve_tokenizer_path
from waymesh.llm.jobs import BYTE_BPE_FILE, PIECE_MODEL_FILE


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def _extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_valid_card_number(match):
    digits = _extract_digits(match)[::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def build_span_report(rows, detectors):
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, (pattern, is_valid)) in enumerate(detectors.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match)
        )
        counts = Counter(kind for _, _, kind, _ in spans)
        digest = sha256(
            ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        )
        yield doc_id, *(counts[kind] for kind in detectors), digest


def max_window_entropy(text, window):
    window_counts = (
        Counter(text[start : start + window]) for start in range(len(text) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in counts.values())
        for counts in window_counts
    )


def measure_contamination(rows, benchmark_items):
    ngram_index = {}
    for item_id, text in benchmark_items:
        words = extract_normalized_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = extract_normalized_words(text)
        hit_positions = set()
        hit_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    hit_ids.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        yield doc_id, len(words), len(hit_positions), len(hit_ids), sha256(
            ",".join(sorted(hit_ids))
        ), bool(hit_positions)


def compute_base_metrics(rows):
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        n_repeated = len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
        yield doc_id, len(words), len("".join(words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeated, failed


def apply_url_rules(rows, rules):
    for page_id, url in rows:
        host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = lower(host), slash + path
        matching_rules = [
            (len(rule_host + prefix), rule_host + prefix, verdict)
            for verdict, rule_host, prefix in rules
            if (host == rule_host or host.endswith(f".{rule_host}"))
            and path.startswith(prefix)
        ]
        yield page_id, host, path, *max(matching_rules, default=(0, None, None))[1:]


def fingerprint(text):
    words = split_on_whitespace(lower(text))
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def cluster_fingerprints(fingerprints, max_distance=3):
    """Given (id, unsigned fingerprint) pairs, map each fingerprint to the smallest id in its connected component."""
    component_ids, unvisited = {}, {value for _, value in fingerprints}
    for doc_id, value in sorted(fingerprints):
        queue = [value] if value in unvisited else []
        unvisited -= {value}
        for member in queue:
            component_ids[member] = doc_id
            neighbours = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbours
            queue += neighbours
    return component_ids


def near_duplicate_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    component_ids = cluster_fingerprints(fingerprints)
    return [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints
    ]


def tokenize_documents(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        yield doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def token_file_listing(rows):
    offset = 0
    for doc_id, ids in tokenize_documents(rows):
        yield doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        offset += len(ids)


def sentencepiece_round_trips(rows):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
    for doc_id, text in rows:
        ids = processor.encode(text or "", add_eos=True)
        digests = sha256(" ".join(map(str, ids))), sha256(processor.decode(ids))
        yield doc_id, len(ids), *digests, len((text or "").encode())


def source_divergence(rows, min_documents=3, top_terms=200):
    """Rank source pairs and overrepresented terms by chi-squared divergence, given (text, lang, source) rows."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))

    def compute_distribution(counts, vocab):
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    for lang, sources in term_counts.items():
        vocab = [
            term
            for term, doc_count in doc_frequencies[lang].items()
            if doc_count >= min_documents
        ]
        pooled = compute_distribution(sum(sources.values(), Counter()), vocab)
        distributions = {
            source: compute_distribution(counts, vocab)
            for source, counts in sources.items()
        }
        for source, p in distributions.items():
            pairs = {
                item: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for item, q in distributions.items()
                if item != source
            }
            terms = {
                t: (p[t] - pooled[t]) ** 2 // pooled[t]
                for t in vocab
                if sources[source][t] and p[t] > pooled[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                yield from (
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                )


def deduplicated_lines(rows, min_documents, keep_first, min_length=1):
    """Yield (id, line count, dropped line count, deduplicated text) for each row."""

    def normalize_line(line):
        return line.encode().strip(b" \t\n\v\f\r").lower().decode()

    occurrences_by_line = defaultdict(list)
    for doc_id, text in sorted(
        {(doc_id, text or "") for doc_id, text in rows}, key=lambda row: row[0] or 0
    ):
        for position, line in enumerate(text.split("\n")):
            occurrences_by_line[normalize_line(line)].append((doc_id, text, position))
    dropped = {
        occurrence
        for line, occurrences in occurrences_by_line.items()
        if len(line) >= min_length
        and len({occurrence[:2] for occurrence in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, text or "", position) not in dropped
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def find_periodic_runs(words, min_length=6, min_repeats=4):
    """Try every period and return the (start, length, period) of each run, plus the text with runs collapsed."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        equality_mask = bytes(map(operator.eq, words, words[period:]))
        for match in re.finditer(b"\1+", equality_mask):
            length = len(match[0]) + period
            if length >= max(min_length, min_repeats * period):
                period_by_span.setdefault((match.start(), length), period)
    runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(word for i, word in enumerate(words) if i not in dropped)


def summarize_periodic_runs(words):
    runs, collapsed = find_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        sha256("".join("{},{},{}\n".format(*run) for run in runs)),
        sha256(collapsed),
    )


def sanitised_spans(texts, max_disclosure=0.9, significance=0.05):
    """Yield each text's spans of email addresses and words that disclose them, checking every address-word pair."""

    def is_risky(entity, term):
        n_docs, n_entity, n_term, n_both = map(
            len,
            (
                texts,
                postings[entity],
                postings[term],
                postings[entity] & postings[term],
            ),
        )
        if (
            n_entity == n_docs
            or math.log(n_both * n_docs / (n_entity * n_term))
            / math.log(n_docs / n_entity)
            <= max_disclosure
        ):
            return False
        tail_count = sum(
            math.comb(n_entity, k) * math.comb(n_docs - n_entity, n_term - k)
            for k in range(n_both, n_term + 1)
        )
        return tail_count / math.comb(n_docs, n_term) <= significance

    postings, parsed_docs = defaultdict(set), []
    for doc_index, text in enumerate(map(lower, texts)):
        mentions = list(re.finditer(PII_PATTERNS["email"][0], text))
        words = list(
            re.finditer(
                "[a-z0-9]+",
                re.sub(
                    PII_PATTERNS["email"][0], lambda match: " " * len(match[0]), text
                ),
            )
        )
        for key in [
            *(match[0] for match in mentions + words),
            *(f"{word[0][:3]}*" for word in words),
        ]:
            postings[key].add(doc_index)
        parsed_docs.append((mentions, words))
    for mentions, words in parsed_docs:
        spans = [("email", *mention.span()) for mention in mentions]
        for word in words:
            risky = [
                any(is_risky(mention[0], form) for mention in mentions)
                for form in (word[0], f"{word[0][:3]}*")
            ]
            spans += [("removed" if risky[1] else "generalised", *word.span())] * risky[
                0
            ]
        yield sorted(spans, key=lambda span: span[1])


def entropy_spans(text, char_classes, allow_list):
    for i, (alphabet, window, min_bits) in enumerate(char_classes):
        for run in re.finditer(f"[{re.escape(alphabet)}]{{{window},}}", text):
            segments = [run[0]]
            for pattern in allow_list:
                segments = [
                    part for segment in segments for part in re.split(pattern, segment)
                ]
            bits = max(
                (
                    round(max_window_entropy(segment, window), 9)
                    for segment in segments
                    if len(segment) >= window
                ),
                default=0,
            )
            if bits >= min_bits and not any(
                set(run[0]) <= set(narrower.alphabet) for narrower in char_classes[:i]
            ):
                yield run.span()
