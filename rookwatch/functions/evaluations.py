"""Column expressions for engine evaluations in movetext, in centipawns from White's perspective."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rookwatch.functions.moves import extract_move_comments

# Evaluations are clamped to this magnitude, which is also used for forced mates.
MAX_CENTIPAWNS = 1000

# The annotation is a score in pawns with up to two decimals, or `#N` for mate in N moves.
_EVAL_MARKER = "[%eval "
_EVAL_PATTERN = r"\[%eval ([+-]?\d++(?:\.\d\d?)?|#-?\d++)\]"


def may_have_evaluations(movetext: Column) -> Column:
    """Check for an evaluation marker, as a cheap prefilter to avoid parsing unanalysed games."""
    return movetext.contains(_EVAL_MARKER)


def parse_evaluations(movetext: Column) -> Column:
    """Parse the first valid evaluation in each move's comments; null for moves without one."""
    notes = F.transform(
        extract_move_comments(movetext),
        lambda text: F.regexp_extract(text, _EVAL_PATTERN, 1),
    )
    return F.transform(notes, _to_centipawns)


def losses(evaluations: Column, side: Column) -> Column:
    """Return one side's centipawn loss per move, floored at 0. `side` is 0 for White, 1 for Black.

    A move is included only if both it and the preceding ply have an evaluation.
    """

    def compute_loss(eval_after: Column, ply: Column) -> Column:
        return F.when(
            ply % 2 == side, (F.get(evaluations, ply - 1) - eval_after) * (1 - 2 * side)
        )

    signed_losses = F.array_compact(F.transform(evaluations, compute_loss))
    return F.transform(signed_losses, lambda loss: F.greatest(loss, F.lit(0)))


def _to_centipawns(note: Column) -> Column:
    score = F.rint(100 * note.try_cast("double"))
    return (
        F.when(note.startswith("#-"), -MAX_CENTIPAWNS)
        .when(note.startswith("#"), MAX_CENTIPAWNS)
        .when(
            note != "",
            F.least(
                F.greatest(score, F.lit(-MAX_CENTIPAWNS)), F.lit(MAX_CENTIPAWNS)
            ).cast("int"),
        )
    )
