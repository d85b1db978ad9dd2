SELECT c.*, t.name AS type_name, t.icon AS type_icon
FROM cars c JOIN car_types t ON c.car_type_id = t.id
