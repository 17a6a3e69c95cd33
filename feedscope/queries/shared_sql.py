"""DuckDB SQL fragments shared by the `*_sql` modules.

The statements favor simplicity over scalability, so that they validate the Spark plans
independently instead of duplicating their logic.
"""

# Feed and message logs with UTC timestamps, dates and 15-minute slots.
LOGS_CTE = """
feed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time),
           make_timestamp(epoch_us(time))::DATE AS date,
           time_bucket(INTERVAL 15 MINUTES, make_timestamp(epoch_us(time))) AS ts
    FROM feed_actions
), messages AS (
    SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time),
           make_timestamp(epoch_us(time))::DATE AS date,
           time_bucket(INTERVAL 15 MINUTES, make_timestamp(epoch_us(time))) AS ts
    FROM message_actions
), activity AS (
    SELECT 'feed' AS product, * FROM feed
    UNION ALL BY NAME
    SELECT 'messages' AS product, * FROM messages
)"""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"

# Feed rows per experiment and their per-user aggregates, flagged as control or treatment.
UNITS_CTE = f"""{LOGS_CTE}, enrolled AS (
    SELECT experiment_id, exp_group = control_group AS in_a, exp_group = treatment_group AS in_b,
           feed.*
    FROM feed JOIN experiments
      ON date BETWEEN first_date AND last_date AND exp_group IN (control_group, treatment_group)
), units AS (
    SELECT experiment_id, exp_group, in_a, in_b, user_id, {LIKES} AS likes, {VIEWS} AS views,
           likes / nullif(views, 0) AS ctr
    FROM enrolled GROUP BY 1, 2, 3, 4, 5
), linearized AS (
    SELECT *, sum(likes) FILTER (in_a) OVER experiment
                  / nullif(sum(views) FILTER (in_a) OVER experiment, 0) AS control_ctr,
           likes - control_ctr * views AS linearized_likes
    FROM units WINDOW experiment AS (PARTITION BY experiment_id)
)"""


def with_late_rows(statement: str) -> str:
    """Rewrite a statement to read the union of the feed log and its late-arriving rows."""
    late_sql = "SELECT * EXCLUDE (arrived_at) FROM late_feed_actions"
    return statement.replace(
        "FROM feed_actions", f"FROM (FROM feed_actions UNION ALL {late_sql})"
    )


def _craig_integral_sql(integrand: str) -> str:
    """Build SQL for a two-sided tail probability in Craig's (1991) form.

    Integrates with the trapezoid rule. The `{s}` placeholder in `integrand` is 1 / sin^2.
    """
    integrand_sql = integrand.format(s="(1 + exp(step / 5))")
    return f"list_sum([{integrand_sql} / cosh(step / 10) FOR step IN range(-400, 401)]) / (10 * pi())"


def normal_tail_sql(z: str) -> str:
    """Build SQL for the two-sided standard normal tail probability at a non-negative `z`."""
    return _craig_integral_sql(f"exp(-({z}) * ({z}) * {{s}} / 2)")


def student_tail_sql(t: str, dof: str) -> str:
    """Build SQL for the two-sided tail probability of Student's t-distribution."""
    return _craig_integral_sql(f"pow(1 + {t} * {t} * {{s}} / {dof}, -{dof} / 2)")
