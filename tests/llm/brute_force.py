"""Unoptimized pure-Python reference implementations of the operators."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

from tests.llm.corpus import Document

Span = tuple[str, int, int]

_NULLS_LAST = math.inf


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def runs(items: Sequence, n: int) -> list[tuple]:
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans: Iterable[Span]) -> str:
    return ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )


def compute_text_stats(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = split_on_whitespace(text)
    nonblank_lines = [
        line for line in (text or "").split("\n") if split_on_whitespace(line)
    ]
    ngrams = runs(tokens, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(nonblank_lines) - len(set(nonblank_lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def find_benchmark_hits(
    text: str | None, items: Sequence[Document]
) -> tuple[set[int], list[int]]:
    tokens = tokenize_normalized(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        if n := min(len(tokenize_normalized(item_text)), 13):
            item_ngrams = set(runs(tokenize_normalized(item_text), n))
            for i in (
                i for i, ngram in enumerate(runs(tokens, n)) if ngram in item_ngrams
            ):
                hit_positions.update(range(i, i + n))
                item_ids.add(item_id)
    return hit_positions, sorted(item_ids - {None})


def generic_secrets(text: str | None) -> list[Span]:
    key_names = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (
            rf"""(?ai)({key_names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            lambda match: len(match[2]) >= 12,
        ),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
    }
    return _find_matches(text, rules)


def well_formed_personal_data(text: str | None) -> list[Span]:
    def get_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_valid_card(match: re.Match) -> bool:
        luhn_terms = (
            sum(divmod(n * (1 + i % 2), 10))
            for i, n in enumerate(get_digits(match)[::-1])
        )
        return 14 <= len(get_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(get_digits(match)) <= 15,
        ),
    }
    if "@" not in (text or ""):
        del rules["email"]
    return _find_matches(text, rules)


def _find_matches(text: str | None, rules: dict) -> list[Span]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def without_repeats(docs: Sequence[Document], min_length: int) -> list[tuple]:
    """Deduplicate substrings across documents, returning (ID, length, removed ranges, kept bytes)."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_doc_id = defaultdict(lambda: _NULLS_LAST)
    results = []
    for doc_id, data in encoded:
        for i in range(len(data) - min_length + 1):
            if doc_id is not None:
                min_doc_id[data[i : i + min_length]] = min(
                    min_doc_id[data[i : i + min_length]], doc_id
                )
    for doc_id, data in encoded:
        drop_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if min_doc_id[data[i : i + min_length]] < (
                _NULLS_LAST if doc_id is None else doc_id
            ):
                drop_mask[i : i + min_length] = b"\1" * min_length
        removed = tuple(match.span() for match in re.finditer(b"\1+", drop_mask))
        results.append(
            (
                doc_id,
                len(data),
                removed,
                bytes(b for b, drop in zip(data, drop_mask) if not drop),
            )
        )
    return results


def shingle_bag(text: str | None) -> Counter:
    tokens = split_on_whitespace(lower(text))
    return Counter(runs(tokens, 5) or [tuple(tokens)])


def weighted_jaccard(left: Counter, right: Counter) -> float:
    overlap = (left & right).total()
    return overlap / (left.total() + right.total() - overlap)


def connected_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the lowest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        smaller, larger = sorted((labels[src], labels[dst]))
        labels = [smaller if label == larger else label for label in labels]
    return labels


def find_duplicate_clusters(docs: Sequence[Document]) -> list[tuple]:
    sorted_docs = sorted(
        docs, key=lambda doc: _NULLS_LAST if doc[0] is None else doc[0]
    )
    bags = [shingle_bag(text) for _, text in sorted_docs]
    inverted_index = defaultdict(list)
    for i, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(i)
    groups = set(map(tuple, inverted_index.values()))
    candidates = {pair for group in groups for pair in combinations(group, 2)}
    edges = (
        pair
        for pair in candidates
        if weighted_jaccard(bags[pair[0]], bags[pair[1]]) >= 0.8
    )
    roots = connected_components(len(bags), edges)
    return [
        (doc_id, sorted_docs[root][0]) for (doc_id, _), root in zip(sorted_docs, roots)
    ]


class SuffixTree:
    """A suffix tree language model that stores all n-gram counts in a single dictionary."""

    END = " "

    def __init__(self, texts: Iterable[str | None], depth: int, min_count: int) -> None:
        self.depth = depth
        self.after = defaultdict(Counter)
        events = [event for text in texts for event in self._events(text)]
        for contexts, token in events:
            for context in contexts:
                self.after[context][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.after.items()}
        )
        gains = Counter()
        for contexts, token in events:
            for context in (
                ctx for ctx in contexts[1:] if self.totals[ctx] >= min_count
            ):
                prob, parent_prob = (
                    self.probability(ctx, token, 1) for ctx in (context, context[1:])
                )
                gains[context] += math.log(prob / parent_prob) / self.totals[context]
        informative_contexts = [
            context for context, gain in gains.items() if gain > 0.01
        ]
        self.retained = {()} | {
            ctx[i:] for ctx in informative_contexts for i in range(len(ctx))
        }

    def probability(self, context: tuple, token: str, held_out: int = 0) -> float:
        count = self.after[context][token] - held_out
        total = self.totals[context] - held_out
        num_successors = len(self.after[context]) - (held_out and not count)
        if not context:
            return (count + 1) / (total + num_successors + 1)
        parent_prob = self.probability(context[1:], token, held_out)
        return (max(count - 0.75, 0) + 0.75 * num_successors * parent_prob) / total

    def scores(self, text: str | None) -> tuple[int, int, int, float, float]:
        events = self._events(text)
        states = [
            max(self.retained.intersection(contexts), key=len) for contexts, _ in events
        ]
        tokens = [token for _, token in events]
        return (
            len(tokens),
            sum(token in self.after[()] for token in tokens),
            self.totals[()],
            sum(math.log10(self.probability((), token)) for token in tokens),
            sum(math.log10(self.probability(*pair)) for pair in zip(states, tokens)),
        )

    def _events(self, text: str | None) -> list[tuple[list[tuple], str]]:
        tokens = [self.END, *split_on_whitespace(lower(text)), self.END]
        return [
            (
                [tuple(tokens[i - n : i]) for n in range(min(i, self.depth) + 1)],
                tokens[i],
            )
            for i in range(1, len(tokens))
        ]
