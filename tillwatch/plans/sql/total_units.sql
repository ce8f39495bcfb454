SELECT sum(units_sold)::BIGINT AS units_total FROM kpi
