"""Array expressions that avoid quadratic cost in the array length."""

# Iteration counts for the first two attempts at a loop. Most ring traversals finish in the first.
_SHORT_LOOP_LENGTHS = "6, 48"


def repeat_until_sql(
    state_var: str, start: str, step: str, done: str, most: str, finish: str
) -> str:
    """Build a SQL loop that sets `state_var` to `start`, updates it with `step` until `done`, and returns `finish`.

    `most` iterations must be enough to reach `done` or a fixed point. `aggregate` cannot exit early, so shorter loops
    are tried first.
    """
    inner_loop = f"aggregate(array_repeat(0, n_steps), {state_var}, ({state_var}, tick) -> if({done}, {state_var}, {step}))"
    attempt = f"({state_var}, n_steps) -> if({done}, {state_var}, {inner_loop})"
    return f"aggregate(array({_SHORT_LOOP_LENGTHS}, {most}), {start}, {attempt}, {state_var} -> {finish})"


def position_mask_sql(positions: str, length: str) -> str:
    """Build SQL for a boolean mask of size `length` that is true at `positions`. `length` must be positive."""
    complement = f"array_except(sequence(0, {length} - 1), {positions})"
    tagged_positions = f"transform(array_distinct({positions}), n -> 2 * n + 1) || transform({complement}, n -> 2 * n)"
    return f"transform(sort_array({tagged_positions}), n -> n & 1 = 1)"
