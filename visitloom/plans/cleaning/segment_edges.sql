SELECT *,
       ['Low', 'Medium', 'High', 'VIP'][
           1 + len([edge FOR edge IN value_edges IF edge < coalesce(revenue_to_cut, 0)])
       ] AS user_value_segment,
       ['Low', 'Medium', 'High'][
           1 + len([edge FOR edge IN hit_edges IF edge < coalesce(hits_to_cut, 0) - 1e-6])
       ] AS engagement_segment
FROM uncut, (
    SELECT quantile_cont(coalesce(revenue_to_cut, 0), [1 / 4, 2 / 4, 3 / 4]) AS value_edges,
           quantile_cont(coalesce(hits_to_cut, 0), [1 / 3, 2 / 3]) AS hit_edges
    FROM uncut
)
