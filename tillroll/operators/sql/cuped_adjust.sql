WITH units AS (SELECT DISTINCT * FROM ab_units),
u AS (SELECT * FROM units WHERE order_value IS NOT NULL AND pre_value IS NOT NULL),
m AS (
    SELECT experiment, covar_samp(order_value, pre_value) AS cov, var_samp(pre_value) AS var,
           corr(order_value, pre_value) AS rho, avg(pre_value) AS mx,
           avg(order_value) FILTER (WHERE arm = 'control') AS my_c, avg(pre_value) FILTER (WHERE arm = 'control') AS mx_c,
           avg(order_value) FILTER (WHERE arm = 'treatment') AS my_t, avg(pre_value) FILTER (WHERE arm = 'treatment') AS mx_t
    FROM u GROUP BY experiment
),
t AS (SELECT *, CASE WHEN var > 0 THEN cov / var END AS theta FROM m)
SELECT experiment, theta, rho,
       my_c - coalesce(theta, 0) * (mx_c - mx) AS mean_control_adj,
       my_t - coalesce(theta, 0) * (mx_t - mx) AS mean_treatment_adj,
       (my_t - coalesce(theta, 0) * (mx_t - mx)) - (my_c - coalesce(theta, 0) * (mx_c - mx)) AS adj_diff,
       my_t - my_c AS raw_diff
FROM t
