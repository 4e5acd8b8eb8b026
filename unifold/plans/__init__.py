"""Whole jobs composed from the operators: the patient preset and its reports."""
