FROM {{refresh_warehouse}}
