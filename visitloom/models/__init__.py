"""Model training, persistence and scoring. Fitting uses MLlib wherever it supports the algorithm.

``TrainingSet.of`` prepares the examples once, a learner's ``fit`` trains a ``Predictor`` on them,
and the predictor scores raw rows.
"""
