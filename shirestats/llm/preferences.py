"""Format preference pairs for training: a shared prompt, two completions and their loss masks.

Uses only Spark expressions and shuffles the texts once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shirestats.functions.expressions import literal, named_columns, is_in
from shirestats.llm.arrays import let, prefix_sums
from shirestats.operators.panels import union_with_tag

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``before_role``, role, ``after_role``, text, ``after_text``, ``after_turn``.

    The loss mask covers the text and ``after_text`` of turns whose role is in ``trained_roles``.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: str) -> str:
        """Return a SQL expression that renders an array of turns as a single string."""
        return f"array_join(transform({turns}, t -> {self._render_turn('t')}), '')"

    def mask(self, turns: str) -> str:
        """Return a SQL expression for the ``start`` and ``end`` of each loss span in the rendered text."""
        end_offsets = prefix_sums(
            f"transform({turns}, t -> length({self._render_turn('t')}))"
        )
        end = f"ends[i] - {len(self.after_turn)}"
        start = f"{end} - {len(self.after_text)} - length(t.text)"
        is_trained_role = is_in("t.role", self.trained_roles)
        span = (
            f"IF({is_trained_role}, named_struct('start', {start}, 'end', {end}), NULL)"
        )
        return let(
            "ends", end_offsets, f"array_compact(transform({turns}, (t, i) -> {span}))"
        )

    def _render_turn(self, turn: str) -> str:
        prefix = literal(self.before_role)
        separator = literal(self.after_role)
        suffix = literal(self.after_text + self.after_turn)
        return f"concat({prefix}, {turn}.role, {separator}, {turn}.text, {suffix})"


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split the two versions of each conversation after their longest common prefix of turns.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``. The result has one row per
    conversation: ``conv_id``, ``n_prompt_turns``, the common turns rendered once as ``prompt``,
    the two completions ``chosen`` and ``rejected``, and ``chosen_mask`` and ``rejected_mask``.
    Each mask lists the spans of its completion to train on, in code points (0-based, end
    exclusive). Masks are computed from lengths, so template markers in a text cannot shift them.

    Turn numbers are only used for sorting. Turns are compared by position, so the versions may be
    numbered differently. Duplicates are removed before the shuffle, so a task holds no more of a
    conversation than its output row. Any conversation that fits in a Spark row is kept in full.

    Duplicate rows count once. Ties on turn number are broken by role and text, and null turn
    numbers sort last. A null text is treated as empty, a null role becomes the template's
    ``missing_role``, and rows with a null ``conv_id`` are dropped. If a version is missing or is a
    prefix of the other, its completion and mask are empty. Empty inputs return no rows.
    """
    normalized_cols = named_columns(
        turn=f"coalesce(CAST(turn AS BIGINT), {2**63 - 1})",
        role=f"coalesce(role, {literal(template.missing_role)})",
        text="coalesce(text, '')",
    )
    normalized_dfs = (
        df.select("conv_id", *normalized_cols) for df in (chosen, rejected)
    )
    turns_df = union_with_tag(dict(zip(SIDES, normalized_dfs)), "side").where(
        "conv_id IS NOT NULL"
    )

    sorted_turns = {
        side: f"sort_array(collect_set(struct(turn, role, text)) FILTER (WHERE side = '{side}'))"
        for side in SIDES
    }
    turn_matches = (
        "zip_with(chosen, rejected, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    )
    prefix_length = (
        f"CAST(array_position(array_append({turn_matches}, false), false) AS INT) - 1"
    )
    slices = {"prompt": "slice(chosen, 1, n_prompt_turns)"}
    slices |= {
        side: f"slice({side}, n_prompt_turns + 1, size({side}))" for side in SIDES
    }
    return (
        turns_df.groupBy("conv_id")
        .agg(*named_columns(**sorted_turns))
        .select("*", *named_columns(n_prompt_turns=prefix_length))
        .select("conv_id", "n_prompt_turns", *named_columns(**slices))
        .select(
            "conv_id",
            "n_prompt_turns",
            *named_columns(**{name: template.render(name) for name in slices}),
            *named_columns(**{f"{side}_mask": template.mask(side) for side in SIDES}),
        )
    )
