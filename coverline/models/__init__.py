"""Feature scaling and model training, tuning and persistence.

Training data stays on the executors. Each pass returns an aggregate whose size depends only on the model,
and models in a hyperparameter grid share passes wherever the algorithm allows. Every fitted model
provides ``transform(df)``, which adds a ``prediction`` column.
"""
