"""Chat formatting with round-trip validation, using only built-in Spark functions.

Each turn is rendered, parsed and compared with its source. On a mismatch, the next escaping level
is tried, so ordinary text is left unchanged and no text can inject or hide a turn.

An escape is a backslash after the first character of a marker: ``<\\/s>`` unescapes to ``</s>``.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.columns import null_to_empty
from millrace.llm.sieve import flag_possible_members

TURNS_PER_PART = 256

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# Opening and closing markers for each role.
INSTRUCTION_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format in which a turn is an opening marker, text, a closing marker and a newline.

    A role missing from ``markers`` uses ``other_markers``, with its URL-encoded name and a newline before the text.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=INSTRUCTION_MARKERS.copy
    )
    other_markers: tuple[str, str] = ("[TURN]", "[/TURN]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        all_markers = self._controls
        if any(
            len(marker) < 2 or "\\" in marker or marker[0] not in "<[{|#"
            for marker in all_markers
        ):
            raise ValueError(
                "a marker starts with one of <[{|#, goes on, and holds no backslash"
            )
        if any(
            inner != outer and inner in outer
            for inner in all_markers
            for outer in all_markers
        ):
            raise ValueError("no marker may be part of another")
        if len({opening for opening, _ in self._pairs}) < len(self._pairs):
            raise ValueError("each role needs an opening marker of its own")

    @property
    def _pairs(self) -> list[tuple[str, str]]:
        return [*self.markers.values(), self.other_markers]

    @property
    def _controls(self) -> list[str]:
        return sorted({marker for pair in self._pairs for marker in pair})

    @property
    def _control_pattern(self) -> str:
        return f"(?:{'|'.join(map(re.escape, self._controls))})"

    @property
    def _leads(self) -> str:
        """The first characters of the markers, escaped for a regex character class."""
        return re.escape("".join(sorted({marker[0] for marker in self._controls})))

    def spellings(self, text: Column) -> list[Column]:
        """Return the text at each escaping level: none, markers only, and every character that can start a marker."""
        patterns = (f"(?={self._control_pattern}).", f"[{self._leads}]")
        return [
            text,
            *(F.regexp_replace(text, pattern, r"$0\\") for pattern in patterns),
        ]

    def unescape(self, body: Column) -> Column:
        return F.when(
            body.contains("\\"), F.regexp_replace(body, rf"([{self._leads}])\\", "$1")
        ).otherwise(body)

    def frame(self, role: Column) -> tuple[Column, Column]:
        """Return the prefix and suffix that wrap a turn's text."""
        head = F.concat(F.lit(self.other_markers[0]), F.url_encode(role), F.lit("\n"))
        tail = F.lit(self.other_markers[1] + "\n")
        for name, (opening, closing) in self.markers.items():
            head = F.when(role == name, opening).otherwise(head)
            tail = F.when(role == name, closing + "\n").otherwise(tail)
        return head, tail

    def _parse_turn(self, segment: Column) -> Column:
        def match_markers(opening: str, closing: str) -> tuple[Column, Column]:
            is_match = segment.startswith(opening) & segment.endswith(closing + "\n")
            return is_match, F.substring(
                segment,
                len(opening) + 1,
                F.length(segment) - len(opening + closing) - 1,
            )

        is_match, content = match_markers(*self.other_markers)
        role_name = F.try_url_decode(F.substring_index(content, "\n", 1))
        turn = F.when(
            is_match,
            F.struct(
                role_name, self.unescape(F.substr(content, F.instr(content, "\n") + 1))
            ),
        )
        for role, pair in self.markers.items():
            is_match, content = match_markers(*pair)
            turn = F.when(
                is_match, F.struct(F.lit(role), self.unescape(content))
            ).otherwise(turn)
        return turn

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into ``(role, text)`` turns, with a null for each malformed segment.

        A segment runs from one marker to the next, so parsing is unambiguous.
        """
        marker = self._control_pattern
        segment_pattern = (
            rf"(?s)(?:{marker}|.)(?:[^{self._leads}]++|(?!{marker}).)*+(?:{marker}\n?)?"
        )
        segments = F.regexp_extract_all(formatted, F.lit(segment_pattern), 0)
        return F.transform(segments, self._parse_turn).cast(_TURNS_SCHEMA)

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return all text covered by the loss mask, unescaped and concatenated."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")


def render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each turn as a ``head``, ``body`` and ``tail`` that parse back to it. No shuffle is required."""
    df = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty().alias("text"),
    )
    head, tail = template.frame(F.col("role"))

    def keep_if_round_trips(body: Column) -> Column:
        parsed = template.parse(F.concat("head", body, "tail"))
        return F.when(parsed == F.array(F.struct("role", "text")), body)

    first_valid_body = F.coalesce(
        *map(keep_if_round_trips, template.spellings(F.col("text")))
    )
    return df.withColumns({"head": head, "tail": tail}).withColumn(
        "body", first_valid_body
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    turns_per_part: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per conversation part: ``conv_id``, ``part``, ``formatted``, ``loss_spans``, ``n_escaped``.

    ``loss_spans`` are the 0-based, end-exclusive code point ranges of the trained role's text. The
    full text is parsed again, and the job fails if the result differs from the source turns.
    A part spans ``turns_per_part`` turn numbers, which spreads a long conversation across tasks;
    concatenating the parts gives the full text. With ``None``, every conversation is one part.

    A null text or role is treated as empty. Turns without a number come last, in a null part. Ties are
    broken by role and text, and duplicate rows become repeated turns. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored regardless of name, and empty input gives empty output.
    """
    template = template or ChatTemplate()
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    segment = F.concat("head", "body", "tail")
    end = F.sum(F.length(segment)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.length("tail")
    span = F.struct(
        (end - F.length("body")).cast("int").alias("start"),
        end.cast("int").alias("end"),
    )
    parts = (
        render_turns(turns, template)
        .withColumn("part", part)
        .withColumns({"span": span, "piece": segment})
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("span", "piece", "role", "text"))
            ).alias("turns"),
            F.count_if(F.col("body") != F.col("text")).alias("n_escaped"),
        )
        .withColumn("formatted", F.array_join("turns.piece", ""))
    )
    expected = F.transform(
        "turns", lambda turn: F.struct(turn["role"], turn["text"])
    ).cast(_TURNS_SCHEMA)
    error = F.raise_error(
        F.format_string("conversation %s does not parse back to its turns", "conv_id")
    )
    validated = F.when(
        template.parse(F.col("formatted")) == expected, F.col("formatted")
    ).otherwise(error)
    loss_turns = F.filter("turns", lambda turn: turn["role"] == template.trained_role)
    return parts.select(
        "conv_id",
        "part",
        validated.alias("formatted"),
        loss_turns["span"].alias("loss_spans"),
        "n_escaped",
    )


def _parse_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse each part into its role and text lines (``listed``), loss text (``trained``) and size metrics."""
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parts.withColumn("turns", template.parse(F.col("formatted"))).select(
        F.struct("conv_id").alias("conversation"),
        "part",
        F.array_join(lines, "").alias("listed"),
        template.loss_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.size("turns").alias("n_turns"),
        F.length("formatted").alias("formatted_chars"),
        "n_escaped",
    )


def audit_conversations(
    parts: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Compute sizes and digests of each conversation's turns and loss text by parsing its parts.

    Single-part conversations are hashed map-side. Only multi-part conversations need their text
    shuffled, since a SHA-256 digest cannot be derived from the digests of the parts.
    """
    parsed = _parse_parts(parts, template or ChatTemplate())
    multipart = parsed.groupBy("conversation").count().filter("count > 1")

    def prehash(name: str) -> Column:
        return F.when(F.col("is_cut"), F.col(name)).otherwise(F.sha2(name, 256))

    def aggregate_digest(name: str) -> Column:
        combined = F.array_join(
            F.sort_array(F.collect_list(F.struct(F.isnull("part"), "part", name)))[
                name
            ],
            "",
        )
        return F.when(F.col("is_cut"), F.sha2(combined, 256)).otherwise(combined)

    return (
        flag_possible_members(parsed, multipart, "conversation", "is_cut")
        .withColumns(
            {
                "loss_chars": F.length("trained"),
                "listed": prehash("listed"),
                "trained": prehash("trained"),
            }
        )
        .groupBy("conversation", "is_cut")
        .agg(
            F.col("conversation.conv_id"),
            F.sum("n_turns").alias("n_turns"),
            aggregate_digest("listed").alias("turns_sha256"),
            F.sum("loss_chars").alias("loss_chars"),
            aggregate_digest("trained").alias("loss_sha256"),
            F.sum("formatted_chars").alias("formatted_chars"),
            F.sum("n_escaped").alias("n_escaped"),
        )
        .drop("conversation", "is_cut")
    )
