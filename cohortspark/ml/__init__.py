"""Student attrition models: datasets, imputation, encoding, class balancing, training, evaluation and explainability.

A leaver is a student-year with `retained` = 0. Leavers are the positive class throughout.
"""
