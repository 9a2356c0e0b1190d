SELECT order_id AS id_pedido, user_id AS id_usuario, eval_set AS tipo_conjunto,
       order_number AS numero_pedido, order_dow AS dia_semana, order_hour_of_day AS hora_dia,
       days_since_prior_order AS dias_desde_ultimo_pedido, is_first_order,
       day_name AS nome_dia_semana, load_date AS dt_carga, batch_id
FROM $silver_orders
