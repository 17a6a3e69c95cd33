"""Statistical models of per-user CTR (likes per view) within experiments.

All models follow the same pattern: Spark aggregates users into a bounded-size summary, one task
per arm or experiment fits the parameters to it, and Spark then applies them to all users.
"""
