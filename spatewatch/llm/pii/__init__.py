"""Finding and redacting personal data, with built-in functions and MLlib only.

Generous patterns propose overlapping spans (``candidates``). Boosted trees weigh each one's
format and surroundings (``features``), and a calibrated threshold for each kind selects among
them (``model``). Spans that pass a strict rule are always selected (``redaction``).
"""
