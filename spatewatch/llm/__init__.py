"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a ``text`` column and, unless documented otherwise, return every
input row with result columns added. A result column replaces an input column of the same name;
other columns pass through. Nothing else in the library depends on this package.
"""
