"""Domain parameters, gathered in one immutable object.

Every operator takes its constants from a ``LiteracyConfig`` so a different
cutoff, network or target window is a parameter, not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class LiteracyConfig:
    # Score at or above which a student counts as literate, and the width of
    # the proximity bands on either side of it.
    cutoff: float = 743.0
    band_width: float = 50.0
    # First year that has targets; earlier results are the base year.
    first_target_year: int = 2024
    # Wide target columns are found by this name prefix; the suffix is the year.
    target_prefix: str = "meta_alfabetizacao_"
    # Level-distribution columns of the result tables and the year they exist.
    level_columns: tuple[str, ...] = tuple(f"proporcao_aluno_nivel_{i}" for i in range(9))
    level_year: int = 2024
    # Network compared with municipal targets, and with state targets.
    municipal_network: str = "3"
    state_network: str = "5"
    # Text of a true flag in the student table.
    flag_true: str = "1"
    # Expected id length and coverage of the municipal results.
    id_length: int = 7
    expected_municipalities: int = 5550
    expected_years: int = 2
    # Size of the municipality universe for key coverage.
    universe_size: int = 5570
    # Anomalous statuses of target-versus-result and their quarantine reasons.
    quarantine_reasons: dict[str, str] = field(
        default_factory=lambda: {
            "meta_nao_publicada": "municipio consta na tabela, meta do ano e nula",
            "municipio_sem_meta": "municipio ausente da tabela de metas",
        }
    )
    quarantine_origin: str = "meta_vs_resultado"
    # Rows returned by the furthest-from-target report.
    furthest_k: int = 30

    def target_year_of(self, column: str) -> int | None:
        """Target year encoded in a wide target column name, or None."""
        if not column.startswith(self.target_prefix):
            return None
        suffix = column[len(self.target_prefix):]
        return int(suffix) if suffix.isdigit() else None


DEFAULT = LiteracyConfig()
