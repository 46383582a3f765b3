select * from mesh_blocks where state_name_2021 = 'New South Wales'
