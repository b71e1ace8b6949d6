"""Feature scalers, twelve model families, walk-forward tuning and a store for fitted models.

The linear families are solved from moments. Every other family provides a function
`fit(examples, scalings, seed, **setting)` that returns one model per scaling. Most also provide
`validate(examples, splits, settings, seed)`, which shares computation to score many models at once.
"""
