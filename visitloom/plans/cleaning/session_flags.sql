SELECT *, (isodow(date) - 1)::INTEGER AS day_of_week, (isodow(date) > 5)::INTEGER AS is_weekend,
       month(date)::INTEGER AS month, quarter(date)::INTEGER AS quarter,
       if(bounces > 0, 1, 0) AS is_bounce,
       if(deviceCategory = 'mobile', 1, 0) AS is_mobile,
       if(deviceCategory = 'tablet', 1, 0) AS is_tablet,
       if(deviceCategory = 'desktop', 1, 0) AS is_desktop,
       if(medium = 'organic', 1, 0) AS is_organic_search,
       if(medium = 'cpc', 1, 0) AS is_paid_search,
       if(medium = 'referral', 1, 0) AS is_referral,
       if(country = 'United States', 1, 0) AS is_us
FROM (
    -- include: flat_sessions.sql
)
