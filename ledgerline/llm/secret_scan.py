"""Secrets in texts, found by one automaton for all rules.

The rules' expressions are compiled, reversed, into one minimal deterministic
automaton. A single pass over the bytes, last to first, then shows every
position at which a match of any rule starts. From the first start on, each
rule's own automaton gives the longest match, and the search for that rule
goes on behind it, so matches are leftmost, longest and do not overlap.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.automaton import Automaton, backwards, compile_rules, parse
from ledgerline.llm.batches import map_batches, texts_of


@dataclass(frozen=True)
class Rule:
    """Text that introduces a secret, and the secret, which counts from ``least`` bytes on.

    A match whose secret is shorter is dropped, and the search goes on behind it.
    """

    kind: str
    lead: str
    secret: str
    least: int
    any_case_lead: bool = False


#: Credentials assigned to a name, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        any_case_lead=True,
    ),
    Rule("access", "AKIA", r"[A-Z0-9]+", 12),
    Rule("hex", "", r"[0-9a-f]{32,}", 32),
)
#: Tokens of code hosts and chat services, web API keys and private-key headers.
MORE_RULES = (
    Rule("host_token", r"gh[pousr]_", r"[A-Za-z0-9]+", 36),
    Rule("chat_token", r"xox[abprs]-", r"[A-Za-z0-9-]+", 10),
    Rule("web_key", "AIza", r"[A-Za-z0-9_-]+", 35),
    Rule("private_key", r"-----BEGIN\x20", r"[A-Z\x20]*PRIVATE\x20KEY-----", 16),
)


@dataclass(frozen=True)
class Scanner:
    rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES

    @cached_property
    def automata(self) -> tuple[Automaton, list[Automaton], list[Automaton]]:
        """Starts of all rules; each rule's whole match; each rule's lead."""
        leads = [parse(rule.lead, rule.any_case_lead) for rule in self.rules]
        whole = [("join", [lead, parse(rule.secret)]) for lead, rule in zip(leads, self.rules)]
        return (
            compile_rules([backwards(node) for node in whole], search=True),
            [compile_rules([node], search=False) for node in whole],
            [compile_rules([node], search=False) for node in leads],
        )

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, kind) of every secret in code points, by start, then in the rules' order."""
        starts, whole, leads = self.automata
        data = text.encode()
        table, ending = starts.table, starts.rules
        found: list[tuple[int, int]] = []
        state, size = 0, len(data)
        for at, byte in enumerate(reversed(data)):
            state = table[state + byte]
            if state in ending:
                found.append((size - 1 - at, state))
        behind = [0] * len(self.rules)
        spans = []
        for start, state in reversed(found):
            for rule in ending[state]:
                if start >= behind[rule]:
                    behind[rule] = end = whole[rule].longest(data, start)
                    if end - leads[rule].longest(data, start) >= self.rules[rule].least:
                        spans.append((start, end, rule))
        # Byte offsets become code points, counted on from one bound to the next.
        point, last, points = 0, 0, {}
        for bound in sorted({b for span in spans for b in span[:2]}):
            point += len(data[last:bound].decode())
            points[bound] = point
            last = bound
        return [(points[a], points[b], self.rules[rule].kind) for a, b, rule in sorted(spans, key=lambda s: (s[0], s[2]))]


def listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """Secrets of every text: counts of the base kinds, their digest and all spans.

    ``spans`` lists kind:start:end, joined by commas, and ``base_sha256`` is
    the digest of such a list of the base kinds. A NULL text counts as empty
    and has no spans.
    """
    scanner = scanner or Scanner()
    base = [rule.kind for rule in BASE_RULES]

    def start():
        def run(batch):
            out = {"doc_id": batch.column("doc_id"), "base_sha256": [], "spans": [], **{f"n_{kind}": [] for kind in base}}
            for text in batch.column("text").to_pylist():
                spans = scanner.spans(text)
                own = [span for span in spans if span[2] in base]
                for kind in base:
                    out[f"n_{kind}"].append(sum(span[2] == kind for span in own))
                out["base_sha256"].append(hashlib.sha256(listed(own).encode()).hexdigest())
                out["spans"].append(listed(spans))
            return out

        return run

    counts = ", ".join(f"n_{kind} long" for kind in base)
    return map_batches(texts_of(docs, "doc_id"), start, f"doc_id long, {counts}, base_sha256 string, spans string")


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each secret replaced by its kind; overlapping ones by the first's."""
    parts, last = [], 0
    for start, end, kind in spans:
        if start >= last:
            parts += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def mask_secrets(docs: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """``docs`` with the secrets in column ``text`` masked; NULL texts stay NULL."""
    scanner = scanner or Scanner()

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(lambda text: text if text is None else mask(text, scanner.spans(text)))

    return docs.withColumn("text", masked("text"))
