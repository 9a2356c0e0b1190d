SELECT order_id AS id_pedido, user_id AS id_usuario, product_id AS id_produto,
       product_name AS nome_produto, department AS nome_departamento, aisle AS corredor,
       order_hour_of_day AS hora_dia, order_dow AS dia_semana, day_name AS nome_dia_semana,
       reordered AS flag_recompra
FROM $gold_order_fact
