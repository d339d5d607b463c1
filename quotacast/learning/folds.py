"""Cross-validation folds grouped by account to prevent label leakage."""

from __future__ import annotations

from quotacast.operators.ranking import uniform_hash


def account_fold_expr(num_folds: int) -> str:
    """Build a select expression that assigns all series of an account to the same zero-based ``fold``."""
    return f"int({uniform_hash(['master_account_id'])} * {num_folds}) AS fold"
