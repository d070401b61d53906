"""Generic DataFrame operators. Only the ``queries`` module is specific to case reports."""
