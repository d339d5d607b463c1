"""Convergence check for iterative model fitting."""


def require_converged(model_name: str, iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        raise RuntimeError(
            f"{model_name} did not converge within {max_iterations} iterations."
        )
