"""DuckDB SQL equivalents of the client and card profile reports."""

from cardloom.plans.common_sql import age_label, mean, ratio

INCOME_DEBT_BY_GENDER = f"""
    SELECT gender, {mean("yearly_income")} AS avg_income, {mean("total_debt")} AS avg_debt
    FROM users GROUP BY ALL
"""


def _compare_to_mean(column: str) -> str:
    return f"sign({column} * count({column}) OVER () - sum({column}) OVER ())"


DEBT_BY_CREDIT_GROUP = f"""
    SELECT credit_score_group,
           {mean("total_debt")} AS avg_debt,
           {mean("credit_score", 0)}::INT AS avg_credit_score
    FROM (VALUES (1, 'Above average credit score'), (-1, 'Below average credit score'))
         sides(side, credit_score_group)
    LEFT JOIN (SELECT *, {_compare_to_mean("credit_score")} AS side FROM users) USING (side)
    GROUP BY credit_score_group
"""

_TIERS = """(
    VALUES ('Poor (<580)', -1e10, 580), ('Fair (580-669)', 580, 670), ('Good (670-739)', 670, 740),
           ('Very Good (740-799)', 740, 800), ('Excellent (800+)', 800, 1e10)
) tiers(credit_tier, low, high)"""
_IN_TIER = "coalesce(credit_score, 800) >= low AND coalesce(credit_score, 800) < high"
_AGE_GROUP = age_label(18, 26, 40, 60)

CREDIT_TIER_BY_AGE = f"""
    SELECT {_AGE_GROUP} AS age_group, credit_tier, count(*) AS num_users
    FROM {_TIERS} JOIN users ON {_IN_TIER}
    GROUP BY 1, 2 ORDER BY min(current_age) NULLS FIRST, 2
"""

CREDIT_AGE_PIVOT = f"""
    SELECT credit_tier,
           count(id) FILTER ({_AGE_GROUP} = '18-25') AS age_18_25,
           count(id) FILTER ({_AGE_GROUP} = '26-39') AS age_26_39,
           count(id) FILTER ({_AGE_GROUP} = '40-59') AS age_40_59,
           count(id) FILTER ({_AGE_GROUP} = '60+') AS age_60_plus
    FROM {_TIERS} LEFT JOIN users ON {_IN_TIER}
    GROUP BY credit_tier, low ORDER BY low
"""

RISKY_USERS = f"""
    SELECT id, total_debt, credit_score, yearly_income FROM users
    QUALIFY {_compare_to_mean("total_debt")} = 1 AND {_compare_to_mean("credit_score")} = -1
    ORDER BY 2 DESC, 1
"""

TOP_DEBT_TO_INCOME = f"""
    FROM (FROM users WHERE yearly_income > 0)
    SELECT id, gender, yearly_income, total_debt,
           {ratio("total_debt", "yearly_income", 6)} AS debt_to_income_ratio
    ORDER BY 5 DESC NULLS LAST, 1 LIMIT 10
"""

HIGH_INCOME_LOW_DEBT = f"""
    SELECT id, yearly_income, total_debt, credit_score FROM users
    QUALIFY {_compare_to_mean("yearly_income")} = 1 AND {_compare_to_mean("total_debt")} = -1
    ORDER BY 2 DESC, 1
"""

CARDS_BY_BRAND = "FROM cards SELECT card_brand, count(id) AS total_cards GROUP BY ALL"

HOLDING_CREDIT_MATRIX = f"""
    WITH holders AS (
        SELECT *, (SELECT count(*) FROM cards WHERE client_id = users.id) AS held FROM users
    ),
    graded AS (
        SELECT total_debt,
               if(held = 1, 3, if(held IN (2, 3, 4), 2, 1)) AS holding,
               if(credit_score >= 750, 1, if(credit_score >= 650, 2, 3)) AS grade
        FROM holders
    )
    SELECT ['High Holdings', 'Medium Holdings', 'Low Holdings'][holding] AS holding_tier,
           ['Excellent', 'Good', 'Fair/Poor'][grade] AS credit_tier,
           count(*) AS customer_count,
           {mean("total_debt", 6)} AS avg_debt_level
    FROM graded GROUP BY holding, grade ORDER BY holding, grade
"""
