"""Code tables of the published data, stated as literal values.

They are short and fixed, so they become literal map expressions that
Catalyst folds into the projection; no join or broadcast is needed.
"""

from __future__ import annotations

# School network code -> name, as published.
NETWORK_NAMES: dict[str, str] = {
    "0": "Total",
    "1": "Federal",
    "2": "Estadual",
    "3": "Municipal",
    "4": "Privada",
    "5": "Pública",
    "6": "Pública com Federal",
}

# School network code -> long description, as published.
NETWORK_DESCRIPTIONS: dict[str, str] = {
    "0": "Total (Federal, Estadual, Municipal e Privada)",
    "1": "Federal",
    "2": "Estadual",
    "3": "Municipal",
    "4": "Privada",
    "5": "Pública (Estadual e Municipal)",
    "6": "Pública (Federal, Estadual e Municipal)",
}

# Network name used by the target tables -> code. Exact text: codes 0 to 5
# only; 'Pública com Federal' has no inverse and any other spelling is unknown.
NETWORK_CODES_BY_NAME: dict[str, str] = {
    "Total": "0",
    "Federal": "1",
    "Estadual": "2",
    "Municipal": "3",
    "Privada": "4",
    "Pública": "5",
}

# Two-digit state code of a municipality id -> (state abbreviation, region).
STATES_BY_CODE: dict[str, tuple[str, str]] = {
    "11": ("RO", "Norte"),
    "12": ("AC", "Norte"),
    "13": ("AM", "Norte"),
    "14": ("RR", "Norte"),
    "15": ("PA", "Norte"),
    "16": ("AP", "Norte"),
    "17": ("TO", "Norte"),
    "21": ("MA", "Nordeste"),
    "22": ("PI", "Nordeste"),
    "23": ("CE", "Nordeste"),
    "24": ("RN", "Nordeste"),
    "25": ("PB", "Nordeste"),
    "26": ("PE", "Nordeste"),
    "27": ("AL", "Nordeste"),
    "28": ("SE", "Nordeste"),
    "29": ("BA", "Nordeste"),
    "31": ("MG", "Sudeste"),
    "32": ("ES", "Sudeste"),
    "33": ("RJ", "Sudeste"),
    "35": ("SP", "Sudeste"),
    "41": ("PR", "Sul"),
    "42": ("SC", "Sul"),
    "43": ("RS", "Sul"),
    "50": ("MS", "Centro-Oeste"),
    "51": ("MT", "Centro-Oeste"),
    "52": ("GO", "Centro-Oeste"),
    "53": ("DF", "Centro-Oeste"),
}

STATE_BY_CODE: dict[str, str] = {code: uf for code, (uf, _) in STATES_BY_CODE.items()}
REGION_BY_CODE: dict[str, str] = {code: region for code, (_, region) in STATES_BY_CODE.items()}
REGION_BY_STATE: dict[str, str] = {uf: region for uf, region in STATES_BY_CODE.values()}
