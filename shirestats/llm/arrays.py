"""SQL array expressions that scale to very long arrays."""

_BLOCK_SIZE = 64


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_sums(numbers: str) -> str:
    """Compute the inclusive prefix sums of an integer array.

    Appending to an array copies it, so only the per-block totals are accumulated that way.
    """

    def sum_block(block_index: str, length: str, initial: str) -> str:
        block_slice = f"slice(_numbers, ({block_index}) * {_BLOCK_SIZE} + 1, {length})"
        return f"aggregate({block_slice}, {initial}, (_sum, _number) -> _sum + _number)"

    block_prefix_sums = f"""aggregate(sequence(0, CAST(size(_numbers) DIV {_BLOCK_SIZE} AS INT)), array(0),
        (_done, _block) -> array_append(_done, {sum_block('_block', _BLOCK_SIZE, '_done[_block]')}))"""
    block_index = f"CAST(_place DIV {_BLOCK_SIZE} AS INT)"
    prefix_sum = sum_block(
        block_index, f"_place % {_BLOCK_SIZE} + 1", f"_before[{block_index}]"
    )
    totals = f"transform(_numbers, (_unused, _place) -> {prefix_sum})"
    return let("_numbers", numbers, let("_before", block_prefix_sums, totals))
