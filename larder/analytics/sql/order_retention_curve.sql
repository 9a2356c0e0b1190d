SELECT *, users_at_least / max(users_at_least) OVER () AS reach_share,
       (users_at_least - users_exactly) / users_at_least AS continue_rate
FROM (
    SELECT order_count, count(*) AS users_exactly,
           (sum(count(*)) OVER (ORDER BY order_count DESC))::BIGINT AS users_at_least
    FROM (
        SELECT count(*) AS order_count FROM $current_orders WHERE user_id IS NOT NULL GROUP BY user_id
    )
    GROUP BY order_count
)
